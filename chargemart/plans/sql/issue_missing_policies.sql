SELECT person_id,
    (SELECT coalesce(max(policy_id), 0) FROM insurance_policy) + row_number() OVER (ORDER BY person_id) AS policy_id,
    printf('POL-%s%06d', if(person_id < 0, '-', ''), abs(person_id)) AS policy_number,
    DATE '2024-01-01' + (person_id % 365)::INTEGER AS policy_start_dt,
    'active' AS policy_status
FROM person ANTI JOIN insurance_policy USING (person_id)
