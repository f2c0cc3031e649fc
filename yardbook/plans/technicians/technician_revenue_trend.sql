-- uses: current_orders
WITH weekly AS (
    SELECT employeenumber, completeddate - dayofweek(completeddate)::INTEGER AS week,
           count(*) AS jobs, sum(amount)::DECIMAL(18, 2) AS revenue
    FROM current_orders
    WHERE employeenumber IS NOT NULL AND completeddate IS NOT NULL
    GROUP BY 1, 2
)
SELECT w.*,
       coalesce(sum(e.revenue) FILTER (e.week = w.week - 7), 0)::DECIMAL(18, 2) AS previous_revenue,
       round(sum(e.revenue) FILTER (e.week >= w.week - 21) * 0.25, 2)::DECIMAL(18, 2)
           AS average_4_weeks,
       sum(e.revenue)::DECIMAL(18, 2) AS revenue_to_date
FROM weekly w JOIN weekly e ON e.employeenumber = w.employeenumber AND e.week <= w.week
GROUP BY 1, 2, 3, 4
