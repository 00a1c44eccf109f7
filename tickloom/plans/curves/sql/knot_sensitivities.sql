WITH priced AS (
    SELECT *,
           CASE WHEN maturity_days = upper_days THEN 0
                ELSE (upper_days - maturity_days) / (upper_days - lower_days) END AS lower_weight
    FROM $valued_flows
    WHERE flow_value IS NOT NULL
), shares AS (
    SELECT *, unnest([lower_days, upper_days]) AS tenor_days, unnest([lower_weight, 1 - lower_weight]) AS weight FROM priced
)
SELECT curve_id, tenor_days, count(*) AS flow_count, sum(-0.0001 * weight * term * flow_value) AS sensitivity
FROM shares
WHERE weight > 0
GROUP BY curve_id, tenor_days
