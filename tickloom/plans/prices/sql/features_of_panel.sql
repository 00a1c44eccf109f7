-- The features of the enclosing query's "panel", whose column "arrival" breaks ties between equal dates.
WITH with_ratio AS (
    SELECT *, lead(close_price) OVER (PARTITION BY ticker ORDER BY date_text NULLS LAST, arrival) / close_price AS ratio
    FROM panel
    WHERE ticker IS NOT NULL
), kept AS (
    SELECT *,
           lag(volume) OVER bars AS lag_vol,
           last_value(volume IGNORE NULLS) OVER bars AS filled
    FROM with_ratio
    WHERE country = 'usa' AND date_text BETWEEN '2000-01-01 00:00:00-05:00' AND '2006-01-01 00:00:00-05:00'
    WINDOW bars AS (PARTITION BY ticker ORDER BY date_text, arrival)
), changed AS (
    SELECT *, nullif(filled / lag(filled) OVER (PARTITION BY ticker ORDER BY date_text, arrival) - 1, 'NaN') AS change_vol
    FROM kept
)
SELECT *,
       CASE WHEN isnan(ratio) THEN NULL WHEN ratio > 0 THEN ln(ratio) WHEN ratio = 0 THEN '-Infinity' END AS fwd_return,
       lag(change_vol) OVER (PARTITION BY ticker ORDER BY date_text, arrival) AS change_lag_vol
FROM changed
