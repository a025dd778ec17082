-- Without rejected_at, which is the time of the run.
SELECT row_number() OVER (ORDER BY row_id) AS reject_id, row_id, reject_reason
FROM $validated_staging
WHERE reject_reason IS NOT NULL
