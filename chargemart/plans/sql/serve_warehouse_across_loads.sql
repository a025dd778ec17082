WITH reported AS (
    SELECT 'before' AS phase, policy_start_date_key, region, person_id, annual_charge
    FROM fact_insurance_charge
    JOIN dim_date ON date_key = policy_start_date_key
    JOIN dim_person USING (person_key)
    JOIN dim_region USING (region_key)
    UNION ALL
    SELECT 'after', policy_start_date_key, region, person_id, annual_charge
    FROM $loadable_policies JOIN $refreshed_people USING (person_id)
    WHERE region IS NOT NULL
)
SELECT phase, policy_start_date_key // 100 AS start_month, region, count(*) AS facts,
    count(DISTINCT person_id) AS holders, sum(annual_charge)::DECIMAL(22, 2) AS total_charge
FROM reported
GROUP BY ALL
