WITH failures AS (
    SELECT generate_subscripts(broken, 1) AS rule_no, unnest(broken) AS fails, reject_reason FROM $validated_staging
)
SELECT rules.rule_no, reason,
    count(*) FILTER (fails) AS failing_rows,
    count(*) FILTER (reject_reason = reason) AS first_failures
FROM $validation_rules rules LEFT JOIN failures ON failures.rule_no = rules.rule_no
GROUP BY ALL
