SELECT person_id,
    count(policy_id) AS policies,
    count(*) FILTER (policy_status = 'active') AS active_policies,
    coalesce(sum(annual_charge), 0)::DECIMAL(22, 2) AS total_charge,
    min(policy_start_dt) AS first_start,
    last(policy_id ORDER BY policy_start_dt, policy_id) FILTER (policy_start_dt IS NOT NULL) AS latest_policy_id
FROM person LEFT JOIN $policies_with_charges USING (person_id)
GROUP BY person_id
