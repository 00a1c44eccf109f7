SELECT list_id,
       CAST(row_number() OVER (PARTITION BY list_id ORDER BY min(item_pos)) AS INTEGER) AS group_rank,
       exchange_group,
       min(item_pos) AS first_pos,
       list(exchange_code ORDER BY item_pos) AS codes
FROM $zip_exchange_lists
GROUP BY list_id, exchange_group
