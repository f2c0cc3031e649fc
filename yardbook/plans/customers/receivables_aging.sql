-- As of 2024-06-30.
-- uses: invoice_ledger_merge
SELECT branch, lower(rtrim(routename, ' ')) AS routename, count(*) AS open_invoices,
       sum(due)::DECIMAL(18, 2) AS open_balance,
       sum(if(age < 31, due, 0))::DECIMAL(18, 2) AS days_0_30,
       sum(if(age > 30 AND age < 61, due, 0))::DECIMAL(18, 2) AS days_31_60,
       sum(if(age > 60 AND age < 91, due, 0))::DECIMAL(18, 2) AS days_61_90,
       sum(if(age > 90, due, 0))::DECIMAL(18, 2) AS days_over_90,
       sum(if(age IS NULL, due, 0))::DECIMAL(18, 2) AS undated
FROM (SELECT *, DATE '2024-06-30' - invoicedate AS age, balance::VARCHAR::DECIMAL(18, 2) AS due
      FROM invoice_ledger_merge WHERE balance > 0)
GROUP BY 1, 2
