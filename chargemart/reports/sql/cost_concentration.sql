WITH holders AS (
    SELECT sum(annual_charge) AS total,
        1 + 100 * (row_number() OVER (ORDER BY sum(annual_charge) DESC, person_key) - 1) // count(*) OVER ()
            AS percentile_no
    FROM fact_insurance_charge
    GROUP BY person_key
)
SELECT percentile_no::INTEGER AS percentile_no, count(*) AS holders,
    sum(total)::DECIMAL(22, 2) AS total_charge, min(total)::DECIMAL(22, 2) AS lowest_total,
    sum(sum(total)) OVER (ORDER BY percentile_no) / nullif(sum(sum(total)) OVER (), 0) AS cumulative_share
FROM holders
GROUP BY percentile_no
