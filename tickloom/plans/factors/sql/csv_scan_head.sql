SELECT file_path, line_no, fields[1] AS month_text,
       fields[list_position(header_names, 'Mkt-RF')] AS mkt_rf,
       fields[list_position(header_names, 'SMB')] AS smb,
       fields[list_position(header_names, 'HML')] AS hml,
       fields[list_position(header_names, 'RF')] AS rf,
       fields[list_position(header_names, 'Extra')] AS extra
FROM $factor_fields
WHERE data_no <= 1188
