WITH with_ratio AS (
    SELECT *, lead(close_price) OVER (PARTITION BY ticker ORDER BY date_text NULLS LAST, row_no) / close_price AS ratio
    FROM price_bars
)
SELECT row_no, ticker, date_text,
       CASE WHEN ticker IS NULL OR isnan(ratio) THEN NULL
            WHEN ratio > 0 THEN ln(ratio)
            WHEN ratio = 0 THEN '-Infinity' END AS fwd_return
FROM with_ratio
