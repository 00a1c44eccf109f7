WITH asked AS (
    SELECT request_id, curve_id, maturity_days AS start_days, zero_rate AS start_rate,
           CAST(maturity_days AS HUGEINT) + 91 AS maturity_days
    FROM $curve_interpolate
)
SELECT request_id, start_rate, zero_rate AS end_rate,
       (zero_rate * maturity_days - start_rate * start_days) / 91 AS forward_rate
FROM $rates_of_asked
