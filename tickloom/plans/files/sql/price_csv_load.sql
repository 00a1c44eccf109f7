WITH picked AS (
    SELECT *,
           cells[list_position(header_names, 'Close')] AS close_text,
           cells[list_position(header_names, 'Volume')] AS volume_text
    FROM $csv_fields
    WHERE in_body
)
SELECT file_path, line_no,
       CASE WHEN NOT list_has_all(header_names, ['Date', 'Close', 'Volume', 'Ticker', 'Country']) THEN 'bad_header'
            WHEN NOT well_shaped THEN 'bad_shape'
            WHEN NOT regexp_full_match(close_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 OR NOT regexp_full_match(volume_text, '[+-]?[0-9]+')
                 OR (volume_text IS NOT NULL AND TRY_CAST(volume_text AS BIGINT) IS NULL) THEN 'bad_number'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN cells[list_position(header_names, 'Date')] END AS date_text,
       CASE WHEN status = 'ok' THEN TRY_CAST(close_text AS DOUBLE) END AS close_price,
       CASE WHEN status = 'ok' THEN TRY_CAST(volume_text AS BIGINT) END AS volume,
       CASE WHEN status = 'ok' THEN cells[list_position(header_names, 'Ticker')] END AS ticker,
       CASE WHEN status = 'ok' THEN cells[list_position(header_names, 'Country')] END AS country
FROM picked
