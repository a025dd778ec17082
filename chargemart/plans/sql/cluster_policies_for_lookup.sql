SELECT policy_id, person_id, policy_number, policy_status, annual_charge
FROM $policies_with_charges
WHERE annual_charge >= 40000
