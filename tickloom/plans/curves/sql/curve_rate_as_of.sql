SELECT flow_id, curve_id, curve_date, zero_rate FROM $valued_flows
