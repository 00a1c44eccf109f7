SELECT exchange_group, pos >> 16 AS page_no, list(pos ORDER BY pos) AS positions, list(exchange_code ORDER BY pos) AS codes
FROM exchange_pairs
GROUP BY ALL
