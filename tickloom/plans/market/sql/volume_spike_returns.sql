SELECT ticker, trade_date, volume,
       volume / avg(volume) OVER baseline AS volume_ratio,
       ln(close_price / lag(close_price, 5) OVER days) AS return_before,
       ln(lead(close_price, 5) OVER days / close_price) AS return_after
FROM $daily_bars
WINDOW days AS (PARTITION BY ticker ORDER BY trade_date),
       baseline AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(volume) OVER baseline = 20 AND sum(volume) OVER baseline > 0 AND 20 * volume > 3 * sum(volume) OVER baseline
