WITH source AS (
    SELECT policy_id, annual_charge AS source_charge FROM $policies_with_charges WHERE annual_charge IS NOT NULL
), facts AS (
    SELECT policy_id, count(*) AS n, sum(annual_charge)::DECIMAL(22, 2) AS fact_charge
    FROM fact_insurance_charge
    GROUP BY policy_id
)
SELECT policy_id,
    CASE
        WHEN n IS NULL THEN 'missing'
        WHEN source_charge IS NULL THEN 'stale'
        WHEN n > 1 THEN 'repeated'
        WHEN source_charge <> fact_charge THEN 'changed'
    END AS finding,
    source_charge,
    coalesce(n, 0) AS fact_rows,
    fact_charge,
    (coalesce(source_charge, 0) - coalesce(fact_charge, 0))::DECIMAL(22, 2) AS difference
FROM source FULL JOIN facts USING (policy_id)
WHERE finding IS NOT NULL
