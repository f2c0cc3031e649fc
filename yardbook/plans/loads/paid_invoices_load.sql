SELECT coalesce(invoiceid, 0) AS invoiceid, coalesce(accountid, 0) AS accountid,
       coalesce(routename, '0') AS routename, invoicedate, paiddate, measures[1] AS invoicedue,
       measures[2] AS paid, measures[3] AS balance, branch, file_date AS lastupdateddate
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(lower(trim(coalesce(m, ''), ' ')),
                                    '|na|n/a|#n/a|null|nan|[+-]?inf(inity)?') THEN 0::DOUBLE
             WHEN regexp_full_match(m, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(m AS DOUBLE)) THEN try_cast(m AS DOUBLE) END
        FOR m IN [invoicedue, paid, balance]] AS measures
    FROM paid_invoice_rows
    WHERE day(file_date) = 1
    QUALIFY file_name = max(file_name) OVER (PARTITION BY branch, file_date)
)
QUALIFY min(list_count(measures)) OVER (PARTITION BY branch, file_date) = 3
