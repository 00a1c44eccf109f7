WITH steps AS $daily_steps, open_dates AS (SELECT DISTINCT country, trade_date AS open_date FROM steps)
SELECT ticker, trade_date, previous_date, country, CAST(count(*) AS INTEGER) AS missed_days, log_return AS gap_return
FROM steps JOIN open_dates USING (country)
WHERE previous_date < open_date AND open_date < trade_date
GROUP BY ALL
