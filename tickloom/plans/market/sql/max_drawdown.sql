WITH marked AS (
    SELECT *, max(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS high FROM $daily_bars
), troughs AS (
    SELECT ticker, trade_date AS trough_date, high, close_price / high AS ratio
    FROM marked
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY close_price / high, trade_date) = 1
)
SELECT ticker,
       1 - ratio AS drawdown,
       min(trade_date) FILTER (ratio < 1 AND close_price = troughs.high) AS peak_date,
       min(trough_date) FILTER (ratio < 1) AS trough_date,
       min(trade_date) FILTER (ratio < 1 AND trade_date > trough_date AND close_price >= troughs.high) AS recovery_date
FROM troughs JOIN marked USING (ticker)
GROUP BY ticker, ratio
