WITH exports AS (
    SELECT 'route_work_rows' AS feed, branch, file_date, file_name, to_json(t) AS fields
    FROM route_work_rows t
    UNION ALL
    SELECT 'employee_total_rows', branch, file_date, file_name, to_json(t) FROM employee_total_rows t
    UNION ALL
    SELECT 'customer_growth_rows', branch, file_date, file_name, to_json(t)
    FROM customer_growth_rows t
    UNION ALL
    SELECT 'paid_invoice_rows', branch, file_date, file_name, to_json(t) FROM paid_invoice_rows t
), cells AS (
    SELECT feed, branch, file_date, unnest(json_keys(fields)) AS column_name,
           unnest(json_extract_string(fields, '$.*')) AS cell
    FROM (FROM exports WHERE day(file_date) = 1
          QUALIFY file_name = max(file_name) OVER (PARTITION BY feed, branch, file_date))
)
SELECT feed, branch, file_date, column_name, count(*) AS row_count,
       count(*) FILTER (cell NOT IN ('', 'NA', 'N/A', '#N/A', 'NULL', 'NaN')) AS non_null
FROM cells
WHERE column_name NOT IN ('branch', 'file_date', 'file_name')
GROUP BY 1, 2, 3, 4
