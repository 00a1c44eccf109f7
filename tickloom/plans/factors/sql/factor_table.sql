SELECT file_path, line_no, month_start, mkt_rf / 100 AS mkt_rf, smb / 100 AS smb, hml / 100 AS hml, rf, extra
FROM $factor_fields
WHERE data_no <= 1188 AND month_start IS NOT NULL
