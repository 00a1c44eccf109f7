-- The last usable delivery of each set and date.
SELECT curve_set, curve_date, max(curve_id) AS curve_id
FROM $dated_files
WHERE curve_date IS NOT NULL AND curve_id IN (SELECT curve_id FROM $curve_validate WHERE usable)
GROUP BY curve_set, curve_date
