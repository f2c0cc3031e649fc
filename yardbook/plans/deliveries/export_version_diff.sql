WITH aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY branch, file_date ORDER BY file_name DESC) AS age
    FROM paid_invoice_rows
    QUALIFY count(DISTINCT file_name) OVER (PARTITION BY branch, file_date) > 1
)
SELECT branch, file_date, invoiceid, accountid, routename, invoicedate, paiddate, invoicedue, paid,
       balance, count(*) FILTER (age = 2) AS old_count, count(*) FILTER (age = 1) AS new_count
FROM aged
GROUP BY ALL
HAVING old_count <> new_count
