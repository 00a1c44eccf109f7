WITH spaced AS (
    SELECT ticker, bar_epoch, bar_epoch - lag(bar_epoch) OVER (PARTITION BY ticker ORDER BY bar_epoch) AS silence
    FROM $timed_bars
    WHERE ticker IS NOT NULL AND volume > 0 AND bar_epoch IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (silence >= 604800) OVER (PARTITION BY ticker ORDER BY bar_epoch) AS spell FROM spaced
)
SELECT ticker, min(bar_epoch) AS start_epoch, max(bar_epoch) AS end_epoch, count(*) AS bar_count
FROM numbered
GROUP BY ticker, spell
