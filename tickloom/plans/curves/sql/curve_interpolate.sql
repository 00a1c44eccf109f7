WITH asked AS (SELECT DISTINCT * FROM rate_requests)
SELECT request_id, curve_id, maturity_days,
       CASE WHEN maturity_days IS NULL THEN 'no_maturity'
            WHEN curve_id IS NULL OR curve_id NOT IN (SELECT curve_id FROM curve_knots) THEN 'unknown_curve'
            WHEN knots_below IS NULL THEN 'bad_curve'
            WHEN zero_rate IS NULL THEN 'out_of_range'
            ELSE 'ok' END AS status,
       zero_rate
FROM $rates_of_asked
