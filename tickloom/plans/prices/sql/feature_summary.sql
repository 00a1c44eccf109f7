SELECT ticker, feature,
       count(*) FILTER (feature_value IS NULL) AS null_count,
       count(*) FILTER (isinf(feature_value)) AS infinite_count,
       count(finite) AS finite_count,
       min(finite) AS min_value,
       max(finite) AS max_value,
       avg(finite) AS mean_value,
       median(finite) AS median_value,
       stddev_samp(finite) AS stddev_value
FROM (SELECT *, CASE WHEN isfinite(feature_value) THEN feature_value END AS finite FROM $feature_series)
GROUP BY ticker, feature
