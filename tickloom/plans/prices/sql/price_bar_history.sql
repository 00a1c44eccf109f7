SELECT ticker, date_text, version_no,
       issued_at AS valid_from,
       lead(issued_at) OVER (PARTITION BY ticker, date_text ORDER BY version_no) AS valid_to,
       close_price, volume, country, withdrawn
FROM $bar_versions
