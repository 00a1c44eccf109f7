SELECT ticker, trade_date, log_return,
       CASE WHEN count(log_return) OVER recent = 21 THEN stddev_samp(log_return) OVER recent * sqrt(252) END AS volatility,
       avg(volume) OVER recent AS mean_volume
FROM $daily_steps
WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS 20 PRECEDING)
