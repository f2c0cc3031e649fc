-- uses: current_orders
SELECT (4 - bit_count(grouping(month, service, branch, routename)))::INTEGER AS depth, month,
       service, branch, routename, count(*) AS jobs, count(DISTINCT accountid) AS accounts,
       sum(amount)::DECIMAL(18, 2) AS revenue
FROM current_orders
GROUP BY ROLLUP (month, service, branch, routename)
HAVING jobs > 0
