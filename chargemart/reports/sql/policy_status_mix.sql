WITH mix AS (
    SELECT region, year(policy_start_dt)::INTEGER AS start_year, policy_status, count(*) AS policies,
        count(DISTINCT person_id) AS holders, coalesce(sum(annual_charge), 0)::DECIMAL(22, 2) AS total_charge
    FROM $policies_with_charges JOIN person USING (person_id)
    WHERE policy_start_dt IS NOT NULL AND policy_status IS NOT NULL AND region IS NOT NULL
    GROUP BY ALL
)
SELECT *, policies / sum(policies) OVER (PARTITION BY region, start_year) AS policy_share FROM mix
