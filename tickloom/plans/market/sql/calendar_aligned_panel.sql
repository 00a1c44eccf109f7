WITH days AS (SELECT * FROM $daily_steps)
SELECT ticker, trade_date, country, close_price, volume, trade_date AS price_date, 0 AS stale_days
FROM days
UNION ALL
SELECT day.ticker, calendar.trade_date, day.country, day.close_price, 0, day.trade_date,
       CAST(row_number() OVER (PARTITION BY day.ticker, day.trade_date ORDER BY calendar.trade_date) AS INTEGER)
FROM days AS day
JOIN (SELECT DISTINCT country, trade_date FROM days) AS calendar
  ON calendar.country = day.country AND calendar.trade_date > day.trade_date AND calendar.trade_date < day.next_date
