WITH claims AS (
    SELECT exchange_code, exchange_group, min(pos) AS pos, count(*) AS listings
    FROM exchange_pairs
    WHERE exchange_code IS NOT NULL AND exchange_group IS NOT NULL
    GROUP BY ALL
)
SELECT exchange_code,
       list(exchange_group ORDER BY pos) AS exchange_groups,
       CAST(sum(listings) AS BIGINT) AS listing_count,
       min(pos) AS first_pos
FROM claims
GROUP BY exchange_code
HAVING count(*) > 1
