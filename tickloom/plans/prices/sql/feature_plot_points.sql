SELECT ticker, feature,
       CAST(date_trunc('week', TRY_CAST(date_text[1:10] AS DATE)) AS DATE) AS week_start,
       count(*) AS point_count,
       first(feature_value ORDER BY date_text, row_no) AS first_value,
       last(feature_value ORDER BY date_text, row_no) AS last_value,
       min(feature_value) AS min_value,
       max(feature_value) AS max_value
FROM $feature_series
WHERE bar_epoch IS NOT NULL AND isfinite(feature_value)
GROUP BY ALL
