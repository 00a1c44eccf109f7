WITH owners AS (
    SELECT exchange_code, arg_min(exchange_group, pos) AS first_group
    FROM exchange_pairs
    WHERE exchange_group IS NOT NULL
    GROUP BY exchange_code
)
SELECT coalesce(first_group, '(unlisted)') AS exchange_group,
       CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
       count(*) AS bar_count,
       count(DISTINCT ticker) AS ticker_count,
       coalesce(sum(close_price * volume) FILTER (volume >= 0), 0) AS turnover
FROM $clean_bars LEFT JOIN owners USING (exchange_code)
GROUP BY ALL
