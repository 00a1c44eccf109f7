WITH faulted AS (
    SELECT *,
           CASE WHEN coalesce(ticker, '') = '' THEN 'no_ticker'
                WHEN bar_epoch IS NULL THEN 'bad_date'
                WHEN NOT coalesce(isfinite(close_price) AND close_price > 0, false) THEN 'bad_close' END AS fault
    FROM $timed_bars
)
SELECT bar.row_no,
       coalesce(bar.fault, CASE WHEN bar.row_no = kept.row_no THEN 'ok' ELSE 'superseded' END) AS status,
       CASE WHEN bar.fault IS NULL THEN kept.row_no END AS kept_row_no,
       coalesce(bar.volume >= 0, false) AS volume_known
FROM faulted AS bar
LEFT JOIN $clean_bars AS kept USING (ticker, bar_epoch)
