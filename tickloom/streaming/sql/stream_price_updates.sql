SELECT ticker, date_text, update_no, issued_at, CASE WHEN NOT isnan(close_price) THEN close_price END AS close_price, volume, country, withdrawn
FROM price_updates
WHERE ticker IS NOT NULL AND date_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date_text ORDER BY issued_at DESC, update_no DESC) = 1
