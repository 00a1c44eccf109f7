WITH releases AS (
    SELECT file_path, lag(file_path) OVER (PARTITION BY split_part(file_path, '/', 1) ORDER BY file_path) AS previous_path
    FROM (SELECT DISTINCT file_path FROM factor_lines)
), stated AS $factor_values
SELECT later.file_path, later.month_start, later.factor, previous_path, earlier.fraction AS old_value, later.fraction AS new_value
FROM stated AS later
JOIN releases USING (file_path)
JOIN stated AS earlier
  ON earlier.file_path = previous_path AND earlier.month_start = later.month_start AND earlier.factor = later.factor
WHERE earlier.fraction IS DISTINCT FROM later.fraction
