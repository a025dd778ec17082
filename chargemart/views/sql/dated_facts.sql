SELECT * FROM $cohort_facts JOIN dim_date ON date_key = policy_start_date_key
