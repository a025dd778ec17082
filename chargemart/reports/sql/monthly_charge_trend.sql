WITH months AS (
    SELECT region, unnest((SELECT list(DISTINCT {'year': year, 'month': month}) FROM dim_date), recursive := true)
    FROM dim_region
), monthly AS (
    SELECT region, year AS start_year, month AS start_month, count(fact_id) AS facts,
        coalesce(sum(annual_charge), 0)::DECIMAL(22, 2) AS total_charge, avg(annual_charge) AS avg_charge
    FROM months LEFT JOIN $dated_facts USING (region, year, month)
    GROUP BY ALL
)
SELECT m.*,
    (sum(m.total_charge) OVER (PARTITION BY m.region, m.start_year ORDER BY m.start_month))::DECIMAL(22, 2)
        AS ytd_charge,
    m.avg_charge / nullif(earlier.avg_charge, 0) AS yoy_ratio
FROM monthly m LEFT JOIN monthly earlier
    ON earlier.region = m.region AND earlier.start_month = m.start_month AND earlier.start_year = m.start_year - 1
