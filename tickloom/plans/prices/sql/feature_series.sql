SELECT row_no, ticker, date_text, bar_epoch,
       unnest(['Return', 'Volume', 'ChangeVol', 'LagVol', 'ChangeLagVol']) AS feature,
       unnest([1, 2, 3, 4, 5]) AS panel_no,
       unnest([fwd_return, volume, change_vol, lag_vol, change_lag_vol]) AS feature_value
FROM $price_features
