SELECT country, trade_date, CAST(row_number() OVER largest_first AS INTEGER) AS move_rank, ticker, log_return
FROM $daily_steps
WHERE country IS NOT NULL AND previous_close IS NOT NULL
WINDOW largest_first AS (
    PARTITION BY country, trade_date
    ORDER BY greatest(close_price, previous_close) / least(close_price, previous_close) DESC, ticker
)
QUALIFY move_rank <= 10
