SELECT policy_id, stg_row_id, charges AS annual_charge, 'USD' AS currency_code
FROM (SELECT * FROM insurance_policy ANTI JOIN policy_charge USING (policy_id))
JOIN person USING (person_id)
JOIN $valid_staged_records ON row_id = stg_row_id
