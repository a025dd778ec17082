SELECT policy_id, person_id,
    row_number() OVER holder AS policy_no,
    lag(policy_id) OVER holder AS previous_policy_id,
    (policy_start_dt - lag(policy_start_dt) OVER holder)::INTEGER AS days_since_previous,
    annual_charge,
    annual_charge - lag(annual_charge) OVER holder AS charge_change
FROM $loadable_policies
WINDOW holder AS (PARTITION BY person_id ORDER BY policy_start_dt, policy_id)
