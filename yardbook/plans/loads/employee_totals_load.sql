SELECT coalesce(employeenumber, 0) AS employeenumber, coalesce(employee, '0') AS employee,
       coalesce(programcategory, '0') AS programcategory,
       CASE WHEN isfinite(COLUMNS('amount$')) THEN COLUMNS('amount$') ELSE 0 END,
       branch, file_date AS lastupdateddate
FROM employee_total_rows
WHERE day(file_date) = 1
QUALIFY file_name = max(file_name) OVER (PARTITION BY branch, file_date)
