-- Each daily bar beside its ticker's previous and next day.
SELECT *,
       lag(trade_date) OVER days AS previous_date,
       lag(close_price) OVER days AS previous_close,
       lag(volume) OVER days AS previous_volume,
       lead(trade_date) OVER days AS next_date,
       ln(close_price / lag(close_price) OVER days) AS log_return,
       ln(lead(close_price) OVER days / close_price) AS fwd_return
FROM $daily_bars
WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
