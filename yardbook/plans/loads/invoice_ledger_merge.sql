-- uses: paid_invoices_load
SELECT *, min(lastupdateddate) OVER (PARTITION BY invoiceid) AS first_month
FROM paid_invoices_load
WHERE invoiceid <> 0
QUALIFY row_number() OVER (
    PARTITION BY invoiceid
    ORDER BY lastupdateddate DESC, paid DESC, balance DESC, invoicedue DESC, paiddate DESC,
             invoicedate DESC, accountid DESC, routename DESC, branch DESC) = 1
