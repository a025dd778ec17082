SELECT fact_id, policy_id, person_id, age, children, sex, smoker, region, date AS start_date,
    year AS start_year, quarter AS start_quarter, month AS start_month, annual_charge, currency_code
FROM $dated_facts
