WITH files AS (
    SELECT file_name, min(landed_at) AS landed_at,
        list(replace(line_text, chr(13), '') ORDER BY line_no) FILTER (line_no <> 1) AS content
    FROM insurance_lines
    GROUP BY file_name
)
SELECT file_name,
    first_value(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name) AS original_file,
    len(content) AS data_lines
FROM files
WHERE len(content) > 0
QUALIFY file_name <> original_file
