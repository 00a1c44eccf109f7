WITH RECURSIVE named AS (
    SELECT * FROM exchange_pairs WHERE exchange_group IS NOT NULL
), links AS (
    SELECT DISTINCT one.exchange_group AS relative_group, other.exchange_group AS neighbour
    FROM named AS one JOIN named AS other USING (exchange_code)
), reached AS (
    SELECT DISTINCT exchange_group, exchange_group AS relative_group FROM named
    UNION
    SELECT exchange_group, neighbour FROM reached JOIN links USING (relative_group)
)
SELECT reached.exchange_group,
       arg_min(relative_group, pos) AS family,
       count(DISTINCT relative_group) AS family_size,
       count(DISTINCT exchange_code) AS family_codes
FROM reached JOIN named ON named.exchange_group = relative_group
GROUP BY reached.exchange_group
