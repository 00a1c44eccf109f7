SELECT ticker, trade_date,
       last(country ORDER BY bar_epoch) AS country,
       first(close_price ORDER BY bar_epoch) AS first_price,
       max(close_price) AS high_price,
       min(close_price) AS low_price,
       last(close_price ORDER BY bar_epoch) AS close_price,
       CAST(sum(volume) FILTER (volume >= 0) AS BIGINT) AS volume,
       count(*) AS bar_count
FROM $clean_bars
GROUP BY ticker, trade_date
