SELECT coalesce(f.region, '(all)') AS region, coalesce(f.sex, '(all)') AS sex,
    coalesce(f.smoker, '(all)') AS smoker, coalesce(f.year::VARCHAR, '(all)') AS start_year,
    count(*) AS facts,
    avg(annual_charge) AS avg_charge,
    avg(smoker_charge) - avg(non_smoker_charge) AS smoker_premium,
    100 * smoker_premium / nullif(avg(non_smoker_charge), 0) AS smoker_premium_pct,
    avg(smoker_charge) / nullif(avg(non_smoker_charge), 0) AS cost_ratio
FROM $dated_facts f
GROUP BY CUBE (f.region, f.sex, f.smoker, f.year)
HAVING count(*) > 0
