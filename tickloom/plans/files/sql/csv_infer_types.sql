WITH columned AS (
    SELECT *, in_body AND well_shaped AS is_record, unnest(generate_series(1, len(header_names))) AS place
    FROM $csv_fields
), valued AS (
    SELECT file_path, place, header_names[place] AS column_name, is_record, CASE WHEN is_record THEN cells[place] END AS cell
    FROM columned
)
SELECT file_path, CAST(place AS INTEGER) AS column_no, column_name,
       CASE WHEN NOT bool_or(is_record) THEN 'string'
            WHEN bool_and(TRY_CAST(cell AS BIGINT) IS NOT NULL AND regexp_full_match(cell, '[+-]?[0-9]+')) FILTER (is_record)
            THEN 'bigint'
            WHEN bool_and(cell IS NULL OR regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
            THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (is_record) AS record_count,
       count(*) FILTER (is_record AND cell IS NULL) AS missing_count
FROM valued
GROUP BY file_path, place, column_name
