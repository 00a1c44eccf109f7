WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY country, trade_date ORDER BY volume / previous_volume, ticker) - 1 AS place,
           count(*) OVER (PARTITION BY country, trade_date) AS size
    FROM $daily_steps
    WHERE country IS NOT NULL AND fwd_return IS NOT NULL AND volume IS NOT NULL AND previous_volume > 0
)
SELECT country, trade_date, CAST(5 * place // size + 1 AS INTEGER) AS quintile,
       count(*) AS ticker_count, avg(fwd_return) AS mean_return
FROM ranked
GROUP BY ALL
