SELECT row_no, bar_epoch IS NOT NULL AS well_formed, bar_epoch, offset_minutes, trade_date,
       CAST(make_timestamp(bar_epoch * 1000000) AS DATE) AS utc_date
FROM $timed_bars
