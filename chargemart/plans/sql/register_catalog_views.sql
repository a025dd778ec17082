SELECT 'staging' AS layer, 'insurance_raw' AS table_name, count(*) AS n_rows FROM insurance_raw
UNION ALL SELECT 'core', 'person', count(*) FROM person
UNION ALL SELECT 'core', 'health_profile', count(*) FROM health_profile
UNION ALL SELECT 'core', 'insurance_policy', count(*) FROM insurance_policy
UNION ALL SELECT 'core', 'policy_charge', count(*) FROM policy_charge
UNION ALL SELECT 'mart', 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'mart', 'dim_sex', count(*) FROM dim_sex
UNION ALL SELECT 'mart', 'dim_smoker', count(*) FROM dim_smoker
UNION ALL SELECT 'mart', 'dim_region', count(*) FROM dim_region
UNION ALL SELECT 'mart', 'dim_person', count(*) FROM dim_person
UNION ALL SELECT 'mart', 'fact_insurance_charge', count(*) FROM fact_insurance_charge
