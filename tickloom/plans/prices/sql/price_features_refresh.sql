WITH panel AS (SELECT *, 0 AS arrival FROM $price_panel_upsert)
SELECT ticker, date_text, fwd_return, volume, change_vol, lag_vol, change_lag_vol
FROM $features_of_panel
