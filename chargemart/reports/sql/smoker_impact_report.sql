SELECT coalesce(f.region, '(all)') AS region, coalesce(f.sex, '(all)') AS sex,
    count(smoker_charge) AS smoker_facts,
    count(non_smoker_charge) AS non_smoker_facts,
    avg(smoker_charge) AS smoker_avg,
    avg(non_smoker_charge) AS non_smoker_avg,
    smoker_avg - non_smoker_avg AS smoker_premium,
    smoker_avg / nullif(non_smoker_avg, 0) AS cost_ratio
FROM $cohort_facts f
GROUP BY CUBE (f.region, f.sex)
HAVING count(*) > 0
