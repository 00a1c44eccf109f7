WITH counted AS (
    SELECT curve_id,
           count(*) AS knots,
           CAST(sum(copies - 1) AS BIGINT) AS repeats,
           count(*) FILTER (tenor_days IS NULL OR rate IS NULL OR NOT isfinite(rate)) AS bad,
           count(DISTINCT tenor_days) FILTER (versions > 1) AS clashes,
           min(tenor_days) AS first_tenor,
           max(tenor_days) AS last_tenor
    FROM (
        SELECT curve_id, tenor_days, rate, count(*) AS copies, count(*) OVER (PARTITION BY curve_id, tenor_days) AS versions
        FROM curve_knots
        GROUP BY curve_id, tenor_days, rate
    )
    GROUP BY curve_id
)
SELECT curve_id,
       file_path IS NOT NULL AS has_file,
       coalesce(knots, 0) AS knot_count,
       coalesce(repeats, 0) AS repeated_rows,
       coalesce(bad, 0) AS bad_knots,
       coalesce(clashes, 0) AS clashing_tenors,
       first_tenor, last_tenor,
       coalesce(bad = 0 AND clashes = 0, false) AS usable
FROM curve_files FULL JOIN counted USING (curve_id)
