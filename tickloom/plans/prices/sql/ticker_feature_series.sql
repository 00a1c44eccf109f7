SELECT row_no, feature, panel_no, date_text, bar_epoch, feature_value
FROM $feature_series
WHERE ticker = 'QUVORZ'
