WITH asked AS (SELECT *, 30 AS maturity_days FROM $dated_files)
SELECT curve_id, curve_set, curve_date,
       CASE WHEN curve_id NOT IN (SELECT curve_id FROM curve_knots) THEN 'no_knots'
            WHEN knots_below IS NULL THEN 'bad_curve'
            WHEN zero_rate IS NULL THEN 'out_of_range'
            ELSE 'ok' END AS status,
       zero_rate
FROM $rates_of_asked
