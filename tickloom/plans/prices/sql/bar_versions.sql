-- Each bar as last delivered, version 0, followed by its distinct updates in order of issue.
WITH versions AS (
    SELECT ticker, date_text, close_price, volume, country, false AS withdrawn, 0 AS version_no
    FROM price_bars
    QUALIFY row_no = max(row_no) OVER (PARTITION BY ticker, date_text)
    UNION ALL BY NAME
    SELECT *, row_number() OVER (PARTITION BY ticker, date_text ORDER BY issued_at, update_no) AS version_no
    FROM (SELECT DISTINCT * FROM price_updates)
)
SELECT * REPLACE (CASE WHEN NOT isnan(close_price) THEN close_price END AS close_price, CAST(version_no AS INTEGER) AS version_no)
FROM versions
WHERE ticker IS NOT NULL AND date_text IS NOT NULL
