-- Every policy once, with its charge if it has one.
SELECT * FROM insurance_policy LEFT JOIN (SELECT DISTINCT * FROM policy_charge) USING (policy_id)
