WITH people AS (SELECT * FROM $refreshed_people),
facts AS (SELECT annual_charge FROM $loadable_policies JOIN people USING (person_id))
SELECT 1 AS run_no,
    (SELECT count(*) FROM dim_date) AS dim_date_rows,
    (SELECT count(*) FROM dim_person) AS dim_person_rows,
    (SELECT count(*) FROM fact_insurance_charge) AS fact_rows,
    (SELECT coalesce(max(person_key), 0) FROM dim_person) AS max_person_key,
    (SELECT coalesce(sum(annual_charge), 0) FROM fact_insurance_charge)::DECIMAL(22, 2) AS total_charge
UNION ALL
SELECT unnest([2, 3]),
    (SELECT count(*) FROM $extend_calendar),
    (SELECT count(*) FROM people),
    (SELECT count(*) FROM facts),
    (SELECT coalesce(max(person_key), 0) FROM people),
    (SELECT coalesce(sum(annual_charge), 0) FROM facts)::DECIMAL(22, 2)
