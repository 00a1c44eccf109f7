SELECT file_path, line_no, CAST(place AS INTEGER) AS column_no, month_start, header_names[place] AS factor,
       numbers[place] / CASE WHEN factor IN ('Mkt-RF', 'SMB', 'HML') THEN 100 ELSE 1 END AS factor_value
FROM (SELECT *, unnest(range(2, len(header_names) + 1)) AS place FROM $factor_fields WHERE month_start IS NOT NULL)
