SELECT *, policy_start_date_key // 100 AS start_month FROM fact_insurance_charge
