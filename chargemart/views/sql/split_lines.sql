-- The data lines of the landing table, cut at their first six commas.
SELECT file_name, line_no, landed_at,
    nullif(parts[1], '') AS age,
    nullif(parts[2], '') AS sex,
    nullif(parts[3], '') AS bmi,
    nullif(parts[4], '') AS children,
    nullif(parts[5], '') AS smoker,
    nullif(parts[6], '') AS region,
    nullif(array_to_string(parts[7:], ','), '') AS charges,
    len(parts) <> 7 AS misshapen
FROM (SELECT *, string_split(line_text, ',') AS parts FROM insurance_lines WHERE line_no <> 1)
