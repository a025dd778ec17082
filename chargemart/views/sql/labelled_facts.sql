SELECT *
FROM fact_insurance_charge
JOIN dim_person USING (person_key)
JOIN dim_region USING (region_key)
JOIN dim_sex USING (sex_key)
JOIN dim_smoker USING (smoker_key)
