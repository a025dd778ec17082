SELECT region, sex, smoker,
    row_number() OVER (PARTITION BY region, sex, smoker ORDER BY annual_charge DESC, policy_id, fact_id)::INTEGER
        AS cost_rank,
    fact_id, policy_id, person_id, annual_charge
FROM $labelled_facts
QUALIFY cost_rank <= 10
