SELECT (floor(bmi / 5) * 5)::INTEGER AS bmi_from,
    count(*) FILTER (smoker = 'yes') AS smoker_policies,
    count(*) FILTER (smoker = 'no') AS non_smoker_policies,
    avg(annual_charge) FILTER (smoker = 'yes') AS smoker_avg,
    avg(annual_charge) FILTER (smoker = 'no') AS non_smoker_avg,
    smoker_avg - non_smoker_avg AS smoker_premium
FROM $policies_with_charges JOIN (SELECT DISTINCT * FROM health_profile) USING (person_id)
WHERE annual_charge IS NOT NULL AND bmi BETWEEN 10 AND 80 AND smoker IN ('yes', 'no')
GROUP BY bmi_from
