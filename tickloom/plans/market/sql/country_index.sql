SELECT country, trade_date,
       count(*) AS ticker_count,
       avg(close_price / previous_close - 1) AS mean_return,
       100 * product(1 + mean_return) OVER (PARTITION BY country ORDER BY trade_date) AS index_level
FROM $daily_steps
WHERE country IS NOT NULL AND previous_close IS NOT NULL
GROUP BY country, trade_date
