WITH repeated_events AS (
    SELECT lower(rtrim(event, ' ')) AS event, count(*) AS row_count,
           count(DISTINCT [lower(rtrim(service_type, ' '))]) AS services
    FROM event_service_mapping
    WHERE event IS NOT NULL
    GROUP BY 1
    HAVING row_count > 1
), uses AS (
    SELECT eventname FROM work_orders UNION ALL SELECT eventname FROM material_lines
)
SELECT 'repeated_order' AS kind, file_date, woheaderid, NULL::VARCHAR AS event,
       count(*) AS row_count, count(*) AS affected_rows
FROM work_orders
WHERE woheaderid IS NOT NULL
GROUP BY file_date, woheaderid
HAVING count(*) > 1
UNION ALL
SELECT CASE services WHEN 1 THEN 'repeated_mapping' ELSE 'conflicting_mapping' END, NULL, NULL,
       event, row_count, (SELECT count(*) FROM uses WHERE lower(rtrim(eventname, ' ')) = event)
FROM repeated_events
