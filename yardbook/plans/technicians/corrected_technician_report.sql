-- uses: technician_report_history, named_orders, named_payroll
WITH lines AS (
    SELECT DISTINCT * EXCLUDE (total_hours, hours_per_day, dollar_per_hour)
    FROM technician_report_history
), roster AS (
    SELECT lower(rtrim(service, ' ')) AS trade, technician AS label, first_name, last_name,
           min(lastupdateddate) AS first_week
    FROM named_orders
    GROUP BY ALL
), hours AS (
    SELECT lastupdateddate AS week, last_name, first_name,
           round(sum(exact_hours), 2)::DECIMAL(16, 2) AS total_hours
    FROM named_payroll
    GROUP BY 1, 2, 3, lower(rtrim(emp_code, ' '))
)
SELECT employeenumber, technician, empfirstname, emplastname, start_of_week, end_of_week,
       lastupdateddate, day_worked, total_hours,
       (round(100 * total_hours / nullif(day_worked, 0))::BIGINT * 0.01)::DECIMAL(16, 2)
           AS hours_per_day,
       dollar_per_day,
       (round(10000 * (SELECT total_dollar FROM technician_work_totals t
                       WHERE (t.lastupdateddate, t.employeenumber, t.technician, t.empfirstname,
                              t.emplastname, t.service) IS NOT DISTINCT FROM
                             (l.lastupdateddate, l.employeenumber, l.technician, l.empfirstname,
                              l.emplastname, l.service))
              / nullif(100 * total_hours, 0))::BIGINT * 0.01)::DECIMAL(16, 2) AS dollar_per_hour,
       sqft_per_day, job_per_day, adjust_job_per_day, special_jobs, rate_per_day, gallon_per_day,
       service
FROM lines l
LEFT JOIN roster r
  ON label = lower(rtrim(technician, ' ')) AND trade = lower(rtrim(service, ' '))
 AND first_week <= start_of_week
LEFT JOIN hours p
  ON week = start_of_week AND r.last_name = p.last_name
 AND (r.first_name = p.first_name OR r.last_name = rtrim(left(p.first_name, 2), ' '))
