WITH dated AS (SELECT * FROM $dated_facts),
selections AS (SELECT unnest(['everything', 'south_recent', 'north_female', 'smokers_2024']) AS selection),
selected AS (
    SELECT 'everything' AS selection, * FROM dated
    UNION ALL SELECT 'south_recent', * FROM dated WHERE region IN ('southeast', 'southwest') AND year IN (2024, 2025)
    UNION ALL SELECT 'north_female', * FROM dated WHERE region IN ('northeast', 'northwest') AND sex = 'female'
    UNION ALL SELECT 'smokers_2024', * FROM dated WHERE smoker = 'yes' AND year = 2024
)
SELECT selection, count(fact_id) AS facts, avg(annual_charge) AS avg_charge,
    avg(smoker_charge) - avg(non_smoker_charge) AS smoker_premium,
    100 * smoker_premium / nullif(avg(non_smoker_charge), 0) AS smoker_premium_pct,
    avg(smoker_charge) / nullif(avg(non_smoker_charge), 0) AS cost_ratio
FROM selections LEFT JOIN selected USING (selection)
GROUP BY selection
