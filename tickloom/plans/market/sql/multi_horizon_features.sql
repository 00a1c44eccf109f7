WITH bridged AS (
    SELECT *, last_value(volume IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date) AS filled
    FROM $daily_bars
)
SELECT ticker, trade_date,
       ln(lead(close_price, 1) OVER days / close_price) AS fwd_return_1,
       ln(lead(close_price, 5) OVER days / close_price) AS fwd_return_5,
       ln(lead(close_price, 21) OVER days / close_price) AS fwd_return_21,
       lag(volume, 1) OVER days AS lag_vol_1,
       lag(volume, 5) OVER days AS lag_vol_5,
       lag(volume, 21) OVER days AS lag_vol_21,
       filled / nullif(lag(filled, 1) OVER days, 0) - 1 AS change_vol_1,
       filled / nullif(lag(filled, 5) OVER days, 0) - 1 AS change_vol_5,
       filled / nullif(lag(filled, 21) OVER days, 0) - 1 AS change_vol_21
FROM bridged
WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
