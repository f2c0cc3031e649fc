-- Quotients are taken in whole cents, because DuckDB divides decimals as doubles.
-- uses: work_order_load
SELECT lastupdateddate, employeenumber, technician, empfirstname, emplastname, service, day_worked,
       total_dollar,
       (round(100 * total_dollar / days)::BIGINT * 0.01)::DECIMAL(16, 2) AS dollar_per_day,
       (round(100 * jobs / days)::BIGINT * 0.01)::DECIMAL(16, 2) AS job_per_day,
       (round(100 * regular_jobs / days)::BIGINT * 0.01)::DECIMAL(16, 2) AS adjust_job_per_day,
       (round(100 * area / (1000 * days))::BIGINT * 0.01)::DECIMAL(16, 2) AS sqft_per_day,
       special_jobs
FROM (
    SELECT lastupdateddate, employeenumber,
           min(w.emplastname || '-' || w.empfirstname) AS technician,
           min(w.empfirstname) AS empfirstname, min(w.emplastname) AS emplastname,
           min(w.service) AS service,
           count(DISTINCT completeddate) AS day_worked, nullif(day_worked, 0) AS days,
           round(sum(completedamount::DECIMAL(24, 6)), 2)::DECIMAL(16, 2) AS total_dollar,
           round(sum(measurement::DECIMAL(24, 6)), 2) AS area,
           count(DISTINCT woheaderid) AS jobs,
           count(DISTINCT woheaderid) FILTER (eventname NOT ILIKE 'recall%') AS regular_jobs,
           count(DISTINCT woheaderid) FILTER (eventname ILIKE 'recall%') AS special_jobs
    FROM work_order_load w
    GROUP BY 1, 2, lower(rtrim(w.emplastname || '-' || w.empfirstname, ' ')),
             lower(rtrim(w.empfirstname, ' ')), lower(rtrim(w.emplastname, ' ')),
             lower(rtrim(w.service, ' '))
)
