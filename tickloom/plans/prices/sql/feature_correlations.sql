WITH stacked AS (
    SELECT ticker, fwd_return,
           unnest(['Volume', 'ChangeVol', 'LagVol', 'ChangeLagVol']) AS feature,
           unnest([volume, change_vol, lag_vol, change_lag_vol]) AS feature_value
    FROM $price_features
), paired AS (
    SELECT ticker, feature,
           CASE WHEN isfinite(feature_value) AND isfinite(fwd_return) THEN feature_value END AS x,
           CASE WHEN x IS NOT NULL THEN fwd_return END AS y
    FROM stacked
)
SELECT ticker, feature, count(x) AS pair_count,
       CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM paired
GROUP BY ticker, feature
