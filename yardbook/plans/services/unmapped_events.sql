WITH uses AS (
    SELECT lower(rtrim(eventname, ' ')) AS event, branch, file_date, true AS is_order
    FROM work_orders
    UNION ALL
    SELECT lower(rtrim(eventname, ' ')), branch, file_date, false FROM material_lines
)
SELECT event,
       coalesce([word FOR word IN ['lawn', 'flowerbed', 'pest', 'tree'] IF contains(event, word)][1],
                'other') AS keyword_service,
       count(*) FILTER (is_order) AS order_rows, count(*) FILTER (NOT is_order) AS material_rows,
       count(DISTINCT branch) AS branches, min(file_date) AS first_week, max(file_date) AS last_week
FROM uses ANTI JOIN event_service_mapping m ON lower(rtrim(m.event, ' ')) = uses.event
WHERE event IS NOT NULL
GROUP BY 1, 2
