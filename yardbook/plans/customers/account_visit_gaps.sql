-- As of 2024-06-30.
-- uses: work_order_load
WITH visits AS (
    SELECT DISTINCT accountid, lower(rtrim(service, ' ')) AS service, completeddate AS day
    FROM work_order_load
    WHERE accountid IS NOT NULL AND service IS NOT NULL AND completeddate <= DATE '2024-06-30'
)
SELECT accountid, service, count(*) AS visits, min(day) AS first_visit, max(day) AS last_visit,
       max(gap)::INTEGER AS longest_gap_days, median(gap) AS median_gap_days,
       (DATE '2024-06-30' - max(day))::INTEGER AS days_since_last
FROM (SELECT *, day - lag(day) OVER (PARTITION BY accountid, service ORDER BY day) AS gap FROM visits)
GROUP BY 1, 2
