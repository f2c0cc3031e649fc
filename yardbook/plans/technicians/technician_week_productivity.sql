-- uses: named_orders, named_payroll
WITH worked AS (
    SELECT lastupdateddate AS week, employeenumber, count(DISTINCT woheaderid) AS jobs,
           coalesce(sum(completedamount::VARCHAR::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS revenue
    FROM named_orders
    WHERE employeenumber IS NOT NULL
    GROUP BY 1, 2
), paid AS (
    SELECT lastupdateddate AS week, employeenumber, count(DISTINCT emp_code) AS pay_codes,
           sum(rounded_hours)::DECIMAL(18, 2) AS paid_hours
    FROM (SELECT DISTINCT lastupdateddate, employeenumber, last_name, first_name FROM named_orders)
    JOIN named_payroll USING (lastupdateddate, last_name, first_name)
    GROUP BY 1, 2
)
SELECT week, employeenumber, jobs, revenue, coalesce(pay_codes, 0) AS pay_codes, paid_hours,
       (round(10000 * revenue / nullif(100 * paid_hours, 0))::BIGINT * 0.01)::DECIMAL(18, 2)
           AS dollar_per_hour
FROM worked LEFT JOIN paid USING (week, employeenumber)
