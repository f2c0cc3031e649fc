-- uses: current_orders
SELECT *, row_number() OVER best_first AS place,
       (sum(revenue) OVER best_first)::DECIMAL(18, 2) AS running_revenue,
       sum(revenue) OVER best_first / nullif(sum(revenue) OVER (), 0) AS running_share
FROM (SELECT accountid, count(*) AS jobs, sum(amount)::DECIMAL(18, 2) AS revenue
      FROM current_orders WHERE accountid IS NOT NULL GROUP BY accountid)
WINDOW best_first AS (ORDER BY revenue DESC, accountid)
