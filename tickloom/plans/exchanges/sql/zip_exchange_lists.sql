SELECT list_id,
       CAST(place AS INTEGER) AS item_pos,
       exchange_groups[place + 1] AS exchange_group,
       exchange_codes[place + 1] AS exchange_code,
       CAST(abs(len(exchange_groups) - len(exchange_codes)) AS INTEGER) AS unpaired_items
FROM (SELECT *, unnest(range(len(exchange_groups))) AS place FROM exchange_lists)
WHERE place < len(exchange_codes)
