-- uses: current_orders, invoice_ledger_merge, paid_invoices_load
WITH worked AS (
    SELECT branch, accountid, month, count(*) AS jobs, sum(amount) AS earned
    FROM current_orders
    GROUP BY ALL
), billed AS (
    SELECT branch, accountid, date_trunc('month', invoicedate)::DATE AS month,
           count(*) AS invoices, sum(invoicedue::VARCHAR::DECIMAL(18, 2)) AS due
    FROM invoice_ledger_merge
    GROUP BY ALL
)
SELECT branch, accountid, month, coalesce(jobs, 0) AS jobs, coalesce(invoices, 0) AS invoices,
       coalesce(earned, 0)::DECIMAL(18, 2) AS field_amount,
       coalesce(due, 0)::DECIMAL(18, 2) AS invoiced_amount,
       (field_amount - invoiced_amount)::DECIMAL(18, 2) AS unbilled,
       CASE WHEN earned IS NULL THEN 'no_work'
            WHEN (branch, month) NOT IN (SELECT (branch, lastupdateddate) FROM paid_invoices_load)
                THEN 'no_export'
            WHEN due IS NULL THEN 'not_invoiced'
            ELSE 'amount_differs' END AS issue
FROM worked FULL JOIN billed USING (branch, accountid, month)
WHERE accountid <> 0 AND month IS NOT NULL AND unbilled <> 0
