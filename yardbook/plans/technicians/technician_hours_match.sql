-- uses: technician_roster, payroll_paid_hours
SELECT service, employeenumber, technician, emp_code, total_hours
FROM technician_roster r
LEFT JOIN payroll_paid_hours p
  ON r.last_name = p.last_name
 AND (r.first_name = p.first_name OR r.last_name = rtrim(left(p.first_name, 2), ' '))
