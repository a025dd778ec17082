-- Without fact_id, whose order is open, and load_utc, which is the time of the run.
SELECT policy_id, person_key, policy_start_date_key, annual_charge, currency_code
FROM $loadable_policies JOIN dim_person USING (person_id)
WHERE policy_start_dt IN (SELECT date FROM dim_date)
