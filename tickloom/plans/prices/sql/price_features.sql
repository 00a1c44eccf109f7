WITH panel AS (SELECT *, row_no AS arrival FROM $timed_bars)
SELECT row_no, ticker, date_text, bar_epoch, fwd_return, volume, change_vol, lag_vol, change_lag_vol
FROM $features_of_panel
