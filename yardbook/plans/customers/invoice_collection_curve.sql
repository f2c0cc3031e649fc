-- uses: invoice_ledger_merge
WITH followed AS (
    SELECT branch, balance <= 0 AS is_settled, greatest(age, 0) AS age
    FROM (SELECT *, if(balance <= 0, paiddate, last_day(lastupdateddate)) - invoicedate AS age
          FROM invoice_ledger_merge)
    WHERE invoicedue > 0 AND age IS NOT NULL
), steps AS (
    SELECT branch, days, count(*) AS open_before,
           count(*) FILTER (WHERE is_settled AND age = days) AS settled
    FROM (SELECT DISTINCT branch, age::INTEGER AS days FROM followed WHERE is_settled)
    JOIN followed USING (branch)
    WHERE age >= days
    GROUP BY ALL
)
SELECT *, 1 - product(1 - settled / open_before) OVER (PARTITION BY branch ORDER BY days)
              AS share_settled
FROM steps
