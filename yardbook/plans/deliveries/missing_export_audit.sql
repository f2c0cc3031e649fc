WITH delivered AS (
    SELECT branch, 'work_orders' AS feed, file_date FROM work_orders
    UNION SELECT branch, 'material_lines', file_date FROM material_lines
    UNION SELECT branch, 'payroll_sheet_rows', file_date FROM payroll_sheet_rows
    UNION SELECT branch, 'route_work_rows', file_date FROM route_work_rows
    UNION SELECT branch, 'employee_total_rows', file_date FROM employee_total_rows
    UNION SELECT branch, 'customer_growth_rows', file_date FROM customer_growth_rows
    UNION SELECT branch, 'paid_invoice_rows', file_date FROM paid_invoice_rows
), feeds (feed, is_weekly) AS (
    VALUES ('work_orders', true), ('material_lines', true), ('payroll_sheet_rows', true),
           ('route_work_rows', false), ('employee_total_rows', false),
           ('customer_growth_rows', false), ('paid_invoice_rows', false)
), on_schedule AS (
    FROM delivered JOIN feeds USING (feed) WHERE is_weekly OR day(file_date) = 1
), missing AS (
    SELECT unnest((SELECT list(DISTINCT branch) FROM delivered)) AS branch, feed, file_date
    FROM feeds JOIN (SELECT DISTINCT is_weekly, file_date FROM on_schedule) USING (is_weekly)
    EXCEPT FROM delivered
)
SELECT *, (SELECT max(file_date) FROM on_schedule d
           WHERE d.branch = m.branch AND d.feed = m.feed AND d.file_date < m.file_date)
          AS last_delivered
FROM missing m
