WITH days AS (
    SELECT unnest(generate_series(min(policy_start_dt) - 7, max(policy_start_dt) + 7, INTERVAL 1 DAY))::DATE AS date
    FROM insurance_policy
)
SELECT *, false AS is_new FROM dim_date
UNION ALL
SELECT strftime(date, '%Y%m%d')::BIGINT, date, year(date)::SMALLINT, quarter(date)::TINYINT,
    month(date)::TINYINT, monthname(date), day(date)::TINYINT, (dayofweek(date) + 1)::TINYINT,
    dayname(date), isodow(date) >= 6, true
FROM days ANTI JOIN dim_date USING (date)
