SELECT 'rows_loaded' AS metric, count(*) AS n_rows FROM insurance_raw
UNION ALL SELECT 'rejected_rows', count(reject_reason) FROM $validated_staging
UNION ALL SELECT 'oltp_persons', count(*) FROM person
UNION ALL SELECT 'oltp_policies', count(*) FROM insurance_policy
UNION ALL SELECT 'oltp_charges', count(*) FROM policy_charge
UNION ALL SELECT 'dim_person_rows', count(*) FROM dim_person
UNION ALL SELECT 'fact_rows', count(*) FROM fact_insurance_charge
