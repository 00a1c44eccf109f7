WITH asked AS (
    SELECT ticker, trade_date, fwd_return, CAST(next_date - trade_date AS INTEGER) AS held_days, curve_id, 30 AS maturity_days
    FROM $daily_steps
    ASOF LEFT JOIN (SELECT * FROM $current_curves WHERE curve_set = 'base') ON trade_date >= curve_date
)
SELECT ticker, trade_date, fwd_return, held_days, curve_id, zero_rate,
       fwd_return - zero_rate * held_days / 365 AS excess_return
FROM $rates_of_asked
