SELECT sex, age, children, count(*) AS facts, avg(annual_charge) AS avg_charge,
    avg(smoker_charge) - avg(non_smoker_charge) AS smoker_premium,
    100 * smoker_premium / nullif(avg(non_smoker_charge), 0) AS smoker_premium_pct,
    avg(smoker_charge) / nullif(avg(non_smoker_charge), 0) AS cost_ratio
FROM $cohort_facts
GROUP BY sex, age, children
