-- Every line with its place among its file's data lines, its month and its numbers in percent.
WITH split AS (
    SELECT file_path, line_no,
           line_no > min(line_no) OVER (PARTITION BY file_path) AND trim(line_text, ' ') <> '' AS is_data,
           [trim(field, ' ') FOR field IN string_split(line_text, ',')] AS fields
    FROM factor_lines
), headed AS (
    SELECT *,
           first(fields) OVER lines AS header_names,
           CASE WHEN is_data THEN count(*) FILTER (is_data) OVER lines END AS data_no,
           [CASE WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(field AS DOUBLE) END FOR field IN fields] AS numbers
    FROM split
    WINDOW lines AS (PARTITION BY file_path ORDER BY line_no)
)
SELECT file_path, line_no, data_no, header_names, fields, numbers,
       CASE WHEN is_data AND regexp_full_match(fields[1], '[0-9]{4}(0[1-9]|1[0-2])') AND fields[1] >= '0001'
            THEN CAST(try_strptime(fields[1], '%Y%m') AS DATE) END AS month_start,
       numbers[list_position(header_names, 'Mkt-RF')] AS mkt_rf,
       numbers[list_position(header_names, 'SMB')] AS smb,
       numbers[list_position(header_names, 'HML')] AS hml,
       numbers[list_position(header_names, 'RF')] AS rf,
       numbers[list_position(header_names, 'Extra')] AS extra
FROM headed
