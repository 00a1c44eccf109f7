SELECT split_part(file_path, '/', 1) AS market, month_start,
       mkt_rf / 100 AS mkt_rf, smb / 100 AS smb, hml / 100 AS hml, file_path
FROM $factor_fields
WHERE month_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market, month_start ORDER BY file_path DESC, line_no DESC) = 1
