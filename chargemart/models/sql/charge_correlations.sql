WITH pairs AS (
    SELECT smoker, annual_charge::DOUBLE AS y, unnest(['age', 'bmi', 'children']) AS feature,
        unnest([age::DOUBLE, bmi::DOUBLE, children::DOUBLE]) AS x
    FROM $policy_examples
)
SELECT coalesce(smoker, '(all)') AS cohort, feature, count(*) AS examples,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope
FROM pairs
GROUP BY feature, ROLLUP (smoker)
