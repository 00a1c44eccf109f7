SELECT row_no,
       row_number() OVER (ORDER BY ticker NULLS LAST, date_text NULLS LAST, row_no) AS sort_pos,
       date_text, CASE WHEN NOT isnan(close_price) THEN close_price END AS close_price, volume, ticker, country
FROM price_bars
