-- DuckDB measures edits in bytes, so each pair is first respelled with one byte per character.
-- uses: payroll_match_exceptions
WITH names AS (
    SELECT DISTINCT issue, last_name || ' ' || first_name AS name FROM payroll_match_exceptions
), pairs AS (
    SELECT w.name AS work_name, p.name AS payroll_name,
           array_to_string(list_distinct(regexp_extract_all(w.name || p.name, '(?s).')), '') AS used,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS single_bytes
    FROM names w JOIN names p ON abs(length(w.name) - length(p.name)) <= 3
    WHERE w.issue = 'no_payroll' AND p.issue = 'no_work'
)
SELECT work_name, payroll_name,
       levenshtein(translate(work_name, used, single_bytes),
                   translate(payroll_name, used, single_bytes))::INTEGER AS distance,
       row_number() OVER (PARTITION BY work_name ORDER BY distance, payroll_name)::INTEGER AS choice
FROM pairs
WHERE distance <= 3
