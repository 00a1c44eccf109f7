SELECT row_number() OVER (ORDER BY min(pos)) AS group_rank,
       exchange_group,
       min(pos) AS first_pos,
       count(*) AS code_count,
       list(exchange_code ORDER BY pos) AS codes
FROM exchange_pairs
GROUP BY exchange_group
