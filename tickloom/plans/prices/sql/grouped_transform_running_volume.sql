SELECT row_no, ticker,
       CASE WHEN ticker IS NOT NULL
            THEN TRY_CAST(sum(volume) OVER (PARTITION BY ticker ORDER BY date_text NULLS LAST, row_no) AS BIGINT)
       END AS running_volume
FROM price_bars
