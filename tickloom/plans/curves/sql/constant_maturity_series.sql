WITH asked AS (SELECT *, unnest([30, 91, 182, 365, 730, 1095, 1825, 2555, 3650]) AS maturity_days FROM $current_curves)
SELECT curve_set, curve_date, maturity_days, curve_id, zero_rate,
       zero_rate - lag(zero_rate) OVER (PARTITION BY curve_set, maturity_days ORDER BY curve_date) AS rate_change
FROM $rates_of_asked
