-- Each distinct flow with its curve, its knots, its zero rate and, if it can be priced, its value.
WITH asked AS (
    SELECT flow.*, curve.curve_id, curve.curve_date
    FROM (SELECT DISTINCT * FROM cash_flows) AS flow
    ASOF LEFT JOIN $current_curves AS curve ON flow.curve_set = curve.curve_set AND flow.value_date >= curve.curve_date
)
SELECT *, maturity_days / 365 AS term, CASE WHEN isfinite(amount) THEN amount * exp(-zero_rate * term) END AS flow_value
FROM $rates_of_asked
