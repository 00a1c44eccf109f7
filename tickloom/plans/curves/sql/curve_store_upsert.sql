SELECT curve_set, curve_date, curve_id, deliveries,
       list(tenor_days ORDER BY tenor_days) AS tenors,
       list(rate / 100 ORDER BY tenor_days) AS zero_rates
FROM $current_curves
JOIN $usable_knots USING (curve_id)
JOIN (SELECT curve_set, curve_date, count(*) AS deliveries FROM $dated_files GROUP BY ALL) USING (curve_set, curve_date)
GROUP BY ALL
