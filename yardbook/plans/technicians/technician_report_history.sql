-- uses: technician_work_totals, technician_material_usage, named_orders, named_payroll
WITH weeks AS (
    SELECT DISTINCT file_date AS week FROM work_orders
), roster AS (
    SELECT DISTINCT week, lower(rtrim(service, ' ')) AS service, employeenumber, technician,
           first_name, last_name
    FROM weeks JOIN named_orders ON lastupdateddate <= week
), hours AS (
    SELECT week, last_name, first_name, round(sum(exact_hours), 2)::DECIMAL(16, 2) AS total_hours
    FROM weeks JOIN named_payroll ON lastupdateddate <= week
    GROUP BY week, last_name, first_name, lower(rtrim(emp_code, ' '))
), matches AS (
    SELECT r.week, service, technician, total_hours
    FROM roster r
    LEFT JOIN hours p
      ON r.week = p.week AND r.last_name = p.last_name
     AND (r.first_name = p.first_name OR r.last_name = rtrim(left(p.first_name, 2), ' '))
)
SELECT t.employeenumber, t.technician, empfirstname, emplastname,
       t.lastupdateddate AS start_of_week, t.lastupdateddate + 6 AS end_of_week, t.lastupdateddate,
       day_worked, total_hours,
       (round(100 * total_hours / nullif(day_worked, 0))::BIGINT * 0.01)::DECIMAL(16, 2)
           AS hours_per_day,
       dollar_per_day,
       (round(10000 * total_dollar / nullif(100 * total_hours, 0))::BIGINT * 0.01)::DECIMAL(16, 2)
           AS dollar_per_hour,
       sqft_per_day, job_per_day, adjust_job_per_day, special_jobs,
       coalesce(rate_per_day, 0) AS rate_per_day, coalesce(gallon_per_day, 0) AS gallon_per_day,
       t.service
FROM technician_work_totals t
LEFT JOIN technician_material_usage u
  ON u.lastupdateddate = t.lastupdateddate AND u.employeenumber = t.employeenumber
 AND u.service = lower(rtrim(t.service, ' '))
LEFT JOIN matches m
  ON m.week = t.lastupdateddate AND m.technician = lower(rtrim(t.technician, ' '))
 AND m.service = lower(rtrim(t.service, ' '))
