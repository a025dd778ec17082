SELECT *, strftime(policy_start_dt, '%Y%m%d')::BIGINT AS policy_start_date_key
FROM $policies_with_charges
WHERE policy_start_dt IS NOT NULL AND annual_charge IS NOT NULL
