-- One row per file, month and factor, as a fraction, from the file's last line for that month.
SELECT file_path, month_start, unnest(['Mkt-RF', 'SMB', 'HML']) AS factor, unnest([mkt_rf, smb, hml]) / 100 AS fraction
FROM (
    SELECT *
    FROM $factor_fields
    WHERE month_start IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_path, month_start)
)
