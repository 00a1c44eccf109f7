SELECT row_no, date_text, CASE WHEN NOT isnan(close_price) THEN close_price END AS close_price, volume, ticker, country
FROM price_bars
WHERE country = 'usa' AND date_text BETWEEN '2000-01-01 00:00:00-05:00' AND '2006-01-01 00:00:00-05:00'
