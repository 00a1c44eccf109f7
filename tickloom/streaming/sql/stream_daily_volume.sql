SELECT country, trade_date,
       count(*) AS bar_count,
       CAST(coalesce(sum(volume) FILTER (volume >= 0), 0) AS BIGINT) AS total_volume,
       coalesce(sum(close_price * volume) FILTER (volume >= 0), 0) AS turnover
FROM $clean_bars
WHERE country IS NOT NULL
GROUP BY country, trade_date
