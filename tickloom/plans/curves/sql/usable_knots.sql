-- The distinct knots of the usable curves.
SELECT DISTINCT curve_id, tenor_days, rate
FROM curve_knots
WHERE curve_id IN (SELECT curve_id FROM $curve_validate WHERE usable)
