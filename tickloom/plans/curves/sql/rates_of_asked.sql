-- Each row of the enclosing query's "asked", with the knots around its maturity and the rate between them.
WITH sides AS (
    SELECT curve_id, maturity_days,
           CAST(count(*) FILTER (tenor_days < maturity_days) AS INTEGER) AS knots_below,
           max(tenor_days) FILTER (tenor_days < maturity_days) AS lower_days,
           arg_max(rate, tenor_days) FILTER (tenor_days < maturity_days) AS lower_rate,
           min(tenor_days) FILTER (tenor_days >= maturity_days) AS upper_days,
           arg_min(rate, tenor_days) FILTER (tenor_days >= maturity_days) AS upper_rate
    FROM (SELECT DISTINCT curve_id, maturity_days FROM asked WHERE maturity_days IS NOT NULL)
    JOIN $usable_knots USING (curve_id)
    GROUP BY curve_id, maturity_days
)
SELECT *,
       CASE WHEN maturity_days = upper_days THEN upper_rate
            WHEN upper_days IS NOT NULL
            THEN lower_rate + (upper_rate - lower_rate) / (upper_days - lower_days) * (maturity_days - lower_days)
       END / 100 AS zero_rate
FROM asked LEFT JOIN sides USING (curve_id, maturity_days)
