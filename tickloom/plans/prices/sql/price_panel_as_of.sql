SELECT ticker, date_text, version_no, issued_at AS valid_from, close_price, volume, country
FROM $bar_versions
WHERE version_no = 0 OR epoch_us(issued_at) <= epoch_us(TIMESTAMP '2006-07-06 00:00:00')
QUALIFY version_no = max(version_no) OVER (PARTITION BY ticker, date_text) AND NOT withdrawn
