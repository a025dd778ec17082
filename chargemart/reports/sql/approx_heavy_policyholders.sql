-- The sketch only picks the candidates, so the reported holders and counts are exact.
SELECT person_id, count(*) AS policies, (sum(count(*)) OVER ())::BIGINT AS all_policies
FROM insurance_policy
GROUP BY person_id
QUALIFY 100 * policies >= all_policies
