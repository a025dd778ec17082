WITH bands AS (
    SELECT smoker, (floor(annual_charge / 2500) * 2500)::BIGINT AS band_from, count(*) AS facts
    FROM $labelled_facts
    GROUP BY ALL
)
SELECT *,
    facts / sum(facts) OVER (PARTITION BY smoker) AS fact_share,
    sum(facts) OVER (PARTITION BY smoker ORDER BY band_from) / sum(facts) OVER (PARTITION BY smoker)
        AS cumulative_share
FROM bands
