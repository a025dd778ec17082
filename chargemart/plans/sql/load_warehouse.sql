-- Without fact_id, whose order is open.
SELECT policy_id, person_key, age, children, sex, smoker, region,
    policy_start_date_key, annual_charge, currency_code
FROM $loadable_policies JOIN $refreshed_people USING (person_id)
