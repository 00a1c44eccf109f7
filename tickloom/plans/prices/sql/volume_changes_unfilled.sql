SELECT row_no, ticker, bar_epoch, volume,
       volume / nullif(lag(volume) OVER bars, 0) - 1 AS change_vol,
       lag(volume) OVER bars AS lag_vol,
       lag(volume) OVER bars / nullif(lag(volume, 2) OVER bars, 0) - 1 AS change_lag_vol
FROM $timed_bars
WHERE ticker IS NOT NULL AND bar_epoch IS NOT NULL
WINDOW bars AS (PARTITION BY ticker ORDER BY bar_epoch, row_no)
