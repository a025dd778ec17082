WITH cover AS (
    SELECT region, sex, smoker, date AS first_day, (date + INTERVAL 1 YEAR)::DATE AS after_last_day,
        count(*) AS facts, sum(annual_charge)::DOUBLE AS total_charge
    FROM $labelled_facts JOIN dim_date ON date_key = policy_start_date_key
    GROUP BY ALL
),
covered_days AS (
    SELECT *, total_charge / (after_last_day - first_day) AS per_day,
        first_day + unnest(range(after_last_day - first_day))::INTEGER AS day
    FROM cover
)
SELECT region, sex, smoker, date_trunc('month', day)::DATE AS month_start,
    sum(facts)::BIGINT AS covered_days,
    sum(per_day) AS earned_charge,
    coalesce(sum(facts) FILTER (day = last_day(day)), 0)::BIGINT AS in_force,
    coalesce(sum(per_day * (after_last_day - day - 1)) FILTER (day = last_day(day)), 0) AS unearned_charge
FROM covered_days
GROUP BY ALL
