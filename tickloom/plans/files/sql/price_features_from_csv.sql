WITH price_bars AS (SELECT * FROM $price_csv_load WHERE status = 'ok'),
     panel AS (SELECT *, (file_path, line_no) AS arrival FROM $timed_bars)
SELECT file_path, line_no, ticker, date_text, bar_epoch, fwd_return, volume, change_vol, lag_vol, change_lag_vol
FROM $features_of_panel
