WITH asked AS (SELECT DISTINCT * FROM rate_requests)
SELECT request_id, knots_below, lower_days, lower_rate, upper_days, upper_rate
FROM $rates_of_asked
