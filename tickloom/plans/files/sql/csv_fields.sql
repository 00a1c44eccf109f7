-- Every line with its unquoted cells, its file's header, and whether it is well shaped.
WITH split AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
           CASE WHEN well_quoted
                THEN [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
                      FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)]
                ELSE string_split(line_text, ',') END AS fields
    FROM price_lines
)
SELECT file_path, line_no,
       line_no > min(line_no) OVER lines AND line_text <> '' AS in_body,
       first(fields) OVER lines AS header_names,
       well_quoted AND len(fields) <= len(header_names) AS well_shaped,
       [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN field END FOR field IN fields] AS cells
FROM split
WINDOW lines AS (PARTITION BY file_path ORDER BY line_no)
