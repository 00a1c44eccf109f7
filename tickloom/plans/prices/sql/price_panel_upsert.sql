SELECT ticker, date_text, close_price, volume, country, update_no
FROM $bar_versions
QUALIFY version_no = max(version_no) OVER (PARTITION BY ticker, date_text) AND NOT withdrawn
