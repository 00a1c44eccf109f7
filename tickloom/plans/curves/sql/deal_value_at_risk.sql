WITH flows AS MATERIALIZED (SELECT * FROM $valued_flows),
moves AS (
    SELECT *, lag(curve_id) OVER (PARTITION BY curve_set ORDER BY curve_date) AS earlier_id FROM $current_curves
), moved AS (
    SELECT deal_id, maturity_days, amount, term, zero_rate, move.curve_date, move.curve_id AS later_id, earlier_id
    FROM flows JOIN moves AS move USING (curve_set)
    WHERE flow_value IS NOT NULL AND value_date - move.curve_date BETWEEN 0 AND 364
), rates AS (
    WITH asked AS (SELECT later_id AS curve_id, maturity_days FROM moved UNION SELECT earlier_id, maturity_days FROM moved)
    SELECT curve_id, maturity_days, zero_rate AS rate FROM $rates_of_asked WHERE zero_rate IS NOT NULL
), losses AS (
    SELECT deal_id, sum(amount * (exp(-zero_rate * term) - exp(-(zero_rate + later.rate - earlier.rate) * term))) AS loss
    FROM moved
    JOIN rates AS later ON later.curve_id = later_id AND later.maturity_days = moved.maturity_days
    JOIN rates AS earlier ON earlier.curve_id = earlier_id AND earlier.maturity_days = moved.maturity_days
    GROUP BY deal_id, curve_date
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY loss DESC)
              <= ceil(count(*) OVER (PARTITION BY deal_id) / 20) AS in_tail
    FROM losses
)
SELECT deal_id, count(loss) AS scenario_count,
       min(loss) FILTER (in_tail) AS value_at_risk, avg(loss) FILTER (in_tail) AS expected_shortfall
FROM (SELECT DISTINCT deal_id FROM flows) LEFT JOIN ranked USING (deal_id)
GROUP BY deal_id
