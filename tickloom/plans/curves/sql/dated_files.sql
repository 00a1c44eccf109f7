-- Each curve file with the set and date that its path gives, if it gives them.
SELECT curve_id,
       CASE WHEN regexp_full_match(file_path, '[^/]+/[0-9]{8}\.zero_rate\.csv') AND file_path NOT LIKE '%/0000%'
            THEN CAST(try_strptime(split_part(file_path, '/', 2)[1:8], '%Y%m%d') AS DATE) END AS curve_date,
       CASE WHEN curve_date IS NOT NULL THEN split_part(file_path, '/', 1) END AS curve_set
FROM curve_files
