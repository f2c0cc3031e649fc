-- uses: work_order_load
SELECT completeddate - dayofweek(completeddate)::INTEGER AS week, employeenumber,
       lower(rtrim(service, ' ')) AS service, count(DISTINCT completeddate) AS day_worked,
       count(DISTINCT woheaderid) AS jobs,
       sum(coalesce(completedamount, 0)::VARCHAR::DECIMAL(18, 2))::DECIMAL(18, 2) AS revenue
FROM work_order_load
WHERE employeenumber IS NOT NULL AND completeddate IS NOT NULL
GROUP BY 1, 2, 3
