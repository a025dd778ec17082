WITH members AS (
    SELECT unnest(['overall', 'region', 'sex', 'age', 'children']) AS breakdown,
        unnest(['(all)', region, sex, age::VARCHAR, children::VARCHAR]) AS member,
        annual_charge, smoker_charge, non_smoker_charge
    FROM $cohort_facts
)
SELECT breakdown, member, count(*) AS facts, avg(annual_charge) AS avg_charge,
    avg(smoker_charge) - avg(non_smoker_charge) AS smoker_premium,
    100 * smoker_premium / nullif(avg(non_smoker_charge), 0) AS smoker_premium_pct,
    row_number() OVER (PARTITION BY breakdown ORDER BY avg(annual_charge) DESC, member)::INTEGER AS cost_rank
FROM members
GROUP BY breakdown, member
