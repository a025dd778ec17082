WITH people AS (
    SELECT person_key, region, sex, avg(smoker_charge) AS if_smoker, avg(non_smoker_charge) AS if_not
    FROM $cohort_facts
    GROUP BY ALL
)
SELECT region, sex, count(if_smoker) AS smokers, count(if_not) AS non_smokers,
    avg(if_smoker) - avg(if_not) AS premium,
    sqrt(var_samp(if_smoker) / smokers + var_samp(if_not) / non_smokers) AS std_error,
    premium - 1.96 * std_error AS ci_low,
    premium + 1.96 * std_error AS ci_high
FROM people
GROUP BY region, sex
HAVING smokers >= 2 AND non_smokers >= 2
