SELECT ticker, month_start,
       CAST(count(*) OVER recent AS INTEGER) AS month_count,
       CASE WHEN min(mkt_rf) OVER recent < max(mkt_rf) OVER recent
            THEN regr_intercept(excess_return, mkt_rf) OVER recent END AS alpha,
       CASE WHEN min(mkt_rf) OVER recent < max(mkt_rf) OVER recent
            THEN regr_slope(excess_return, mkt_rf) OVER recent END AS beta
FROM $monthly_excess_returns
WHERE excess_return IS NOT NULL AND mkt_rf IS NOT NULL
WINDOW recent AS (PARTITION BY ticker ORDER BY month_start RANGE INTERVAL 35 MONTHS PRECEDING)
QUALIFY month_count >= 12
