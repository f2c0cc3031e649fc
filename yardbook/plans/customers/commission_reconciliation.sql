-- uses: employee_totals_load, current_orders
WITH reported AS (
    SELECT employeenumber, lastupdateddate AS month,
           sum(completedamount::VARCHAR::DECIMAL(18, 2))::DECIMAL(18, 2) AS reported_amount,
           sum(commissionamount::VARCHAR::DECIMAL(18, 2))::DECIMAL(18, 2) AS commission
    FROM employee_totals_load GROUP BY 1, 2
), field AS (
    SELECT employeenumber, month, sum(amount)::DECIMAL(18, 2) AS field_amount
    FROM current_orders WHERE month IS NOT NULL GROUP BY 1, 2
)
SELECT employeenumber, month, reported_amount, field_amount,
       (reported_amount - field_amount)::DECIMAL(18, 2) AS difference, commission,
       commission / nullif(field_amount, 0) AS commission_rate
FROM reported FULL JOIN field USING (employeenumber, month)
WHERE employeenumber <> 0
