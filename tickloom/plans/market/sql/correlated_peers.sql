WITH exchanges AS (
    SELECT ticker, arg_max(exchange_code, bar_epoch) AS exchange_code
    FROM $clean_bars
    WHERE exchange_code IS NOT NULL
    GROUP BY ticker
), listed AS (
    SELECT * FROM $daily_steps JOIN exchanges USING (ticker) WHERE log_return IS NOT NULL
), candidates AS (
    SELECT own.ticker, other.ticker AS peer, count(*) AS shared_days, corr(own.log_return, other.log_return) AS correlation
    FROM listed AS own JOIN listed AS other USING (exchange_code, trade_date)
    WHERE own.ticker <> other.ticker
    GROUP BY own.ticker, other.ticker
    HAVING count(*) >= 20 AND min(own.log_return) < max(own.log_return) AND min(other.log_return) < max(other.log_return)
)
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS INTEGER) AS peer_rank,
       peer, shared_days, correlation
FROM candidates
QUALIFY peer_rank <= 3
