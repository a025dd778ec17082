SELECT * FROM (
    SELECT policy_id, person_id,
        annual_charge IS NULL AS no_charge,
        person_id NOT IN (SELECT person_id FROM dim_person) AS no_person,
        (policy_start_dt IN (SELECT date FROM dim_date)) IS NOT TRUE AS no_date,
        annual_charge
    FROM $policies_with_charges
)
WHERE no_charge OR no_person OR no_date
