WITH closes AS (
    SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month_start, arg_max(close_price, bar_epoch) AS close_price
    FROM $clean_bars
    GROUP BY ALL
), fractions AS (
    SELECT month_code,
           CASE WHEN isfinite(mkt_rf) THEN mkt_rf / 100 END AS mkt_rf,
           CASE WHEN isfinite(smb) THEN smb / 100 END AS smb,
           CASE WHEN isfinite(hml) THEN hml / 100 END AS hml,
           CASE WHEN isfinite(rf) THEN rf / 100 END AS rf
    FROM factor_months
)
SELECT this.ticker, this.month_start,
       this.close_price / previous.close_price - 1 AS month_return,
       month_return - rf AS excess_return,
       mkt_rf, smb, hml, rf
FROM closes AS this
JOIN closes AS previous ON this.ticker = previous.ticker AND this.month_start = previous.month_start + INTERVAL 1 MONTH
LEFT JOIN fractions ON month_code = year(this.month_start) * 100 + month(this.month_start)
