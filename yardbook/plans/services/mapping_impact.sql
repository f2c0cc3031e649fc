-- uses: work_order_load
SELECT coalesce([word FOR word IN ['lawn', 'flowerbed', 'pest', 'tree']
                 IF contains(lower(eventname), word)][1], 'other') AS keyword_service,
       lower(rtrim(service, ' ')) AS mapped_service, count(*) AS row_count,
       count(DISTINCT lower(rtrim(eventname, ' '))) AS events,
       sum(coalesce(completedamount, 0)::VARCHAR::DECIMAL(18, 2))::DECIMAL(18, 2) AS revenue
FROM work_order_load
WHERE woheaderid IS NOT NULL
GROUP BY 1, 2
