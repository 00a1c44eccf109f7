WITH accepted AS (
    SELECT *
    FROM $timed_bars
    WHERE ticker IS NOT NULL AND bar_epoch IS NOT NULL
    WINDOW earlier AS (PARTITION BY ticker ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(bar_epoch > max(bar_epoch) OVER earlier, true)
), bridged AS (
    SELECT *, lead(close_price) OVER bars / close_price AS ratio, last_value(volume IGNORE NULLS) OVER bars AS filled
    FROM accepted
    WINDOW bars AS (PARTITION BY ticker ORDER BY row_no)
)
SELECT row_no, ticker, bar_epoch,
       CASE WHEN isnan(ratio) THEN NULL WHEN ratio > 0 THEN ln(ratio) WHEN ratio = 0 THEN '-Infinity' END AS fwd_return,
       volume,
       nullif(filled / lag(filled) OVER bars - 1, 'NaN') AS change_vol,
       lag(volume) OVER bars AS lag_vol,
       nullif(lag(filled) OVER bars / lag(filled, 2) OVER bars - 1, 'NaN') AS change_lag_vol
FROM bridged
WINDOW bars AS (PARTITION BY ticker ORDER BY row_no)
