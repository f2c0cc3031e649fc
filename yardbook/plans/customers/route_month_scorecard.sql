-- uses: route_work_load, paid_invoices_load, current_orders
WITH billing AS (
    SELECT branch, lastupdateddate AS month, lower(rtrim(routename, ' ')) AS routename,
           sum(amountbilled::VARCHAR::DECIMAL(18, 2))::DECIMAL(18, 2) AS billed
    FROM route_work_load GROUP BY 1, 2, 3
), invoices AS (
    SELECT branch, lastupdateddate AS month, lower(rtrim(routename, ' ')) AS routename,
           sum(balance::VARCHAR::DECIMAL(18, 2))::DECIMAL(18, 2) AS open_balance
    FROM paid_invoices_load GROUP BY 1, 2, 3
), field AS (
    SELECT branch, month, coalesce(routename, '0') AS routename,
           sum(amount)::DECIMAL(18, 2) AS field_revenue
    FROM current_orders WHERE month IS NOT NULL GROUP BY 1, 2, 3
)
SELECT branch, month, routename, billed, field_revenue,
       (billed - field_revenue)::DECIMAL(18, 2) AS billing_gap, open_balance
FROM billing
FULL JOIN invoices USING (branch, month, routename)
FULL JOIN field USING (branch, month, routename)
