-- uses: named_orders, named_payroll
WITH days AS (
    SELECT last_name, first_name, work_date,
           sum(hours::VARCHAR::DECIMAL(18, 2))::DECIMAL(18, 2) AS hours
    FROM (SELECT last_name, first_name, start_of_week + unnest([0, 1, 2, 3, 4, 5, 6]) AS work_date,
                 unnest([sun, mon, tue, wed, thur, fri, sat]) AS hours
          FROM named_payroll SEMI JOIN named_orders USING (last_name, first_name))
    GROUP BY 1, 2, 3
)
SELECT d.*, count(DISTINCT woheaderid) AS jobs,
       CASE WHEN jobs > 0 AND hours <= 0 THEN 'no_hours'
            WHEN jobs = 0 AND hours > 0 THEN 'no_jobs' END AS issue
FROM days d
LEFT JOIN named_orders o
  ON o.last_name = d.last_name AND o.first_name = d.first_name AND completeddate = work_date
GROUP BY 1, 2, 3, 4
HAVING issue IS NOT NULL
