-- uses: technician_roster, payroll_paid_hours
SELECT last_name, first_name, count(DISTINCT employeenumber) AS employee_numbers,
       count(emp_code) AS pay_codes, sum(total_hours)::DECIMAL(18, 2) AS total_hours,
       CASE WHEN pay_codes = 0 THEN 'no_payroll' WHEN employee_numbers = 0 THEN 'no_work'
            ELSE 'ambiguous' END AS issue
FROM (FROM technician_roster UNION ALL BY NAME FROM payroll_paid_hours)
WHERE last_name IS NOT NULL AND first_name IS NOT NULL
GROUP BY 1, 2
HAVING employee_numbers <> 1 OR pay_codes <> 1
