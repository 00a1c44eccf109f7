-- Every bar with its instant, offset and local day, all null unless its time is well formed.
WITH checked AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9][+-][0-9]{2}:[0-5][0-9]')
                     AND date_text[1:4] > '0000' AND date_text[12:13] < '24' AND date_text[21:25] <= '18:00'
                THEN try_strptime(date_text[1:19], '%Y-%m-%d %H:%M:%S') END AS local_time
    FROM price_bars
)
SELECT * EXCLUDE (local_time),
       CASE WHEN local_time IS NOT NULL
            THEN TRY_CAST(date_text[20] || '1' AS INTEGER)
                 * (TRY_CAST(date_text[21:22] AS INTEGER) * 60 + TRY_CAST(date_text[24:25] AS INTEGER)) END AS offset_minutes,
       CAST(epoch(local_time) AS BIGINT) - 60 * offset_minutes AS bar_epoch,
       CAST(local_time AS DATE) AS trade_date
FROM checked
