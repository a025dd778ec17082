-- The mean is rounded in whole millionths, because DuckDB averages decimals in floating point.
WITH totals AS (
    SELECT region, sex, smoker, count(*) AS facts, (sum(annual_charge) * 1000000)::HUGEINT AS millionths
    FROM $labelled_facts
    GROUP BY ALL
), means AS (
    SELECT region, sex, smoker, facts,
        ((sign(millionths) * ((2 * abs(millionths) + facts) // (2 * facts)))::DECIMAL(30, 0) * 0.000001)
            ::DECIMAL(16, 6) AS avg_charge
    FROM totals
)
SELECT *, row_number() OVER (ORDER BY avg_charge DESC, region, sex, smoker)::INTEGER AS cost_rank FROM means
