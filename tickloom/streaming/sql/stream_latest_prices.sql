SELECT ticker, row_no, bar_epoch, close_price, volume,
       lead(close_price) OVER newest_first AS previous_close,
       ln(close_price / previous_close) AS last_return
FROM $clean_bars
WINDOW newest_first AS (PARTITION BY ticker ORDER BY bar_epoch DESC)
QUALIFY row_number() OVER newest_first = 1
