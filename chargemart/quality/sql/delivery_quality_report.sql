SELECT file_name,
    count(line_no) AS data_lines,
    count(*) FILTER (misshapen) AS misshapen_lines,
    count(reject_reason) AS rejected_lines,
    count(reject_reason) / nullif(count(line_no), 0) AS reject_rate,
    coalesce(sum(charges_d) FILTER (reject_reason IS NULL), 0)::DECIMAL(22, 2) AS accepted_charges
FROM (SELECT DISTINCT file_name FROM insurance_lines) LEFT JOIN $validated_lines USING (file_name)
GROUP BY file_name
