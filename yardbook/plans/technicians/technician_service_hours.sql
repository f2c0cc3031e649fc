-- uses: named_orders, named_payroll
WITH jobs AS (
    SELECT * REPLACE (lower(rtrim(service, ' ')) AS service), lastupdateddate AS week
    FROM named_orders
    WHERE employeenumber IS NOT NULL AND woheaderid IS NOT NULL
), claims AS (
    SELECT week, last_name, first_name, branch, employeenumber, service,
           count(DISTINCT woheaderid) AS jobs
    FROM jobs
    GROUP BY ALL
), pools AS (
    SELECT week, last_name, first_name, pool, (100 * sum(rounded_hours))::BIGINT AS hundredths
    FROM (SELECT *, lastupdateddate AS week FROM named_payroll)
    LEFT JOIN (SELECT DISTINCT week, last_name, first_name, branch, branch AS pool FROM claims)
        USING (week, last_name, first_name, branch)
    GROUP BY ALL
), shares AS (
    SELECT week, employeenumber, service,
           hundredths * sum(jobs) OVER so_far // sum(jobs) OVER whole
           - hundredths * (sum(jobs) OVER so_far - jobs) // sum(jobs) OVER whole AS hundredths
    FROM claims JOIN pools USING (week, last_name, first_name)
    WHERE pool IS NULL OR pool = branch
    WINDOW whole AS (PARTITION BY week, last_name, first_name, pool),
           so_far AS (whole ORDER BY employeenumber, service NULLS FIRST, branch)
), totals AS (
    SELECT week, employeenumber, service, count(DISTINCT woheaderid) AS jobs,
           coalesce(sum(completedamount::VARCHAR::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS revenue,
           (0.01 * sum(hundredths)::BIGINT)::DECIMAL(18, 2) AS hours
    FROM (FROM jobs UNION ALL BY NAME FROM shares)
    GROUP BY ALL
)
SELECT *, (round(10000 * revenue / nullif(100 * hours, 0))::BIGINT * 0.01)::DECIMAL(18, 2)
              AS dollar_per_hour
FROM totals
