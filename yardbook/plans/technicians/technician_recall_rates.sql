-- uses: current_orders, recall_attribution
SELECT employeenumber, n AS jobs, redone_jobs, redone_jobs / n AS recall_rate,
       CASE WHEN redone_jobs = 0 THEN 0
            ELSE (recall_rate + 3.8416 / (2 * n)
                  - 1.96 * sqrt(recall_rate * (1 - recall_rate) / n + 3.8416 / (4 * n * n)))
                 / (1 + 3.8416 / n) END AS at_least
FROM (
    SELECT employeenumber, count(*) AS n,
           count(*) FILTER (WHERE woheaderid IN (
               SELECT cause_woheaderid FROM recall_attribution WHERE days_after <= 30
           )) AS redone_jobs
    FROM current_orders
    WHERE employeenumber IS NOT NULL AND eventname NOT ILIKE 'recall%'
    GROUP BY 1
)
