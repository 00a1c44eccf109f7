SELECT file_path,
       count(month_start) AS monthly_lines,
       count(month_start) FILTER (mkt_rf IS NULL OR smb IS NULL OR hml IS NULL) AS incomplete_lines,
       min(month_start) AS first_month,
       max(month_start) AS last_month,
       coalesce(date_diff('month', first_month, last_month) + 1 - count(DISTINCT month_start), 0) AS missing_months,
       count(month_start) - count(DISTINCT month_start) AS repeated_lines,
       count(month_start) FILTER (data_no > 1188) AS lines_cut,
       count(*) FILTER (data_no <= 1188 AND month_start IS NULL) AS stray_lines
FROM $factor_fields
GROUP BY file_path
