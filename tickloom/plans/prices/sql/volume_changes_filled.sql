WITH bridged AS (
    SELECT *, last_value(volume IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY bar_epoch, row_no) AS filled
    FROM $timed_bars
    WHERE ticker IS NOT NULL AND bar_epoch IS NOT NULL
)
SELECT row_no, ticker, bar_epoch, volume,
       filled / nullif(lag(filled) OVER bars, 0) - 1 AS change_vol,
       lag(volume) OVER bars AS lag_vol,
       lag(filled) OVER bars / nullif(lag(filled, 2) OVER bars, 0) - 1 AS change_lag_vol
FROM bridged
WINDOW bars AS (PARTITION BY ticker ORDER BY bar_epoch, row_no)
