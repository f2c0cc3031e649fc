-- uses: current_orders
SELECT week, service,
       row_number() OVER (PARTITION BY week, service
                          ORDER BY dollar_per_day DESC, employeenumber)::INTEGER AS place,
       employeenumber, day_worked, revenue, dollar_per_day
FROM (
    SELECT lastupdateddate AS week, service, employeenumber,
           count(DISTINCT completeddate) AS day_worked, sum(amount)::DECIMAL(18, 2) AS revenue,
           (round(100 * revenue / day_worked)::BIGINT * 0.01)::DECIMAL(18, 2) AS dollar_per_day
    FROM current_orders
    WHERE employeenumber IS NOT NULL AND service IS NOT NULL AND completeddate IS NOT NULL
    GROUP BY 1, 2, 3
)
QUALIFY place <= 10
