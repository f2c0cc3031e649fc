-- uses: named_payroll
SELECT lower(rtrim(emp_code, ' ')) AS emp_code, last_name, first_name,
       round(sum(exact_hours), 2)::DECIMAL(16, 2) AS total_hours
FROM named_payroll
GROUP BY 1, 2, 3
