SELECT request_id, curve_id, maturity_days, zero_rate FROM $curve_interpolate
