WITH delivered AS (
    SELECT 'work_orders' AS feed, branch, file_date, '' AS file_name FROM work_orders
    UNION ALL SELECT 'material_lines', branch, file_date, '' FROM material_lines
    UNION ALL SELECT 'payroll_sheet_rows', branch, file_date, '' FROM payroll_sheet_rows
    UNION ALL SELECT 'route_work_rows', branch, file_date, file_name FROM route_work_rows
    UNION ALL SELECT 'employee_total_rows', branch, file_date, file_name FROM employee_total_rows
    UNION ALL SELECT 'customer_growth_rows', branch, file_date, file_name FROM customer_growth_rows
    UNION ALL SELECT 'paid_invoice_rows', branch, file_date, file_name FROM paid_invoice_rows
), sizes AS (
    SELECT feed, branch, file_date, file_name <> '' AND day(file_date) = 1 AS monthly,
           count(*) AS row_count
    FROM delivered
    GROUP BY feed, branch, file_date, file_name
    QUALIFY file_name = max(file_name) OVER (PARTITION BY feed, branch, file_date)
)
SELECT feed, branch, file_date, row_count,
       median(row_count) OVER (PARTITION BY feed, branch, monthly ORDER BY file_date
                               ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS usual_rows
FROM sizes
QUALIFY (3 * row_count < 2 * usual_rows OR 2 * row_count > 3 * usual_rows)
    AND pow(row_count - usual_rows, 2) > 16 * usual_rows
