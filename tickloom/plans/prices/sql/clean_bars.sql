-- The last sound bar of each ticker and instant.
SELECT *
FROM $timed_bars
WHERE ticker <> '' AND bar_epoch IS NOT NULL AND isfinite(close_price) AND close_price > 0
QUALIFY row_no = max(row_no) OVER (PARTITION BY ticker, bar_epoch)
