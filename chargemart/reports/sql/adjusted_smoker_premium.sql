WITH compared AS (
    SELECT *, smoker_charge - avg(non_smoker_charge) OVER (PARTITION BY region, sex, age, children) AS excess
    FROM $cohort_facts
)
SELECT region, count(smoker_charge) AS smoker_facts, count(excess) AS matched_facts,
    avg(smoker_charge) - avg(non_smoker_charge) AS raw_premium, avg(excess) AS adjusted_premium
FROM compared
GROUP BY region
HAVING smoker_facts > 0
