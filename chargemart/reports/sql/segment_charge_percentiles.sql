WITH segments AS (
    SELECT region, sex, smoker, count(*) AS facts, list(annual_charge ORDER BY annual_charge) AS charges
    FROM $labelled_facts
    GROUP BY ALL
)
SELECT region, sex, smoker, facts,
    charges[1] AS min_charge,
    charges[ceil(facts * 0.25)::BIGINT] AS p25,
    charges[ceil(facts * 0.50)::BIGINT] AS p50,
    charges[ceil(facts * 0.75)::BIGINT] AS p75,
    charges[ceil(facts * 0.90)::BIGINT] AS p90,
    charges[ceil(facts * 0.99)::BIGINT] AS p99,
    charges[facts] AS max_charge
FROM segments
