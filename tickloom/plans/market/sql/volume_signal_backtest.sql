WITH days AS (SELECT * FROM $daily_steps),
calendar AS (
    SELECT *, lead(trade_date) OVER (PARTITION BY country ORDER BY trade_date) AS exit_date
    FROM (SELECT DISTINCT country, trade_date FROM days WHERE country IS NOT NULL)
), ranked AS (
    SELECT country, trade_date, ticker, close_price,
           row_number() OVER (PARTITION BY country, trade_date ORDER BY volume / previous_volume, ticker) AS place,
           count(*) OVER (PARTITION BY country, trade_date) AS size
    FROM days
    WHERE volume IS NOT NULL AND previous_volume > 0
), positions AS (
    SELECT *, size // 5 AS k, CASE WHEN place <= k THEN -1 / k ELSE 1 / k END AS weight
    FROM ranked JOIN calendar USING (country, trade_date)
    WHERE place <= k OR place > size - k
), trades AS (
    SELECT country, trade_date, ticker, k, weight AS change, 0 AS gain FROM positions
    UNION ALL
    SELECT held.country, exit_date, held.ticker, 0, -weight, weight * (day.close_price / held.close_price - 1)
    FROM positions AS held
    ASOF JOIN days AS day ON day.ticker = held.ticker AND held.exit_date >= day.trade_date
), netted AS (
    SELECT country, trade_date, max(k) AS k, abs(sum(change)) AS change, sum(gain) AS gain
    FROM trades
    GROUP BY country, trade_date, ticker
), daily AS (
    SELECT country, trade_date, coalesce(max(k), 0) AS side_count, coalesce(sum(change), 0) AS turnover,
           coalesce(sum(gain), 0) AS gross_return, gross_return - 0.001 * turnover AS net_return
    FROM calendar LEFT JOIN netted USING (country, trade_date)
    GROUP BY country, trade_date
)
SELECT *, sum(net_return) OVER (PARTITION BY country ORDER BY trade_date) AS total_return FROM daily
