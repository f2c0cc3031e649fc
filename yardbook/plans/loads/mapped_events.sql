-- The service of each mapped event; null where its rows disagree or one of them names none.
SELECT lower(rtrim(event, ' ')) AS event,
       CASE WHEN count(service_type) = count(*)
             AND count(DISTINCT lower(rtrim(service_type, ' '))) = 1
            THEN min(service_type) END AS service_type
FROM event_service_mapping
WHERE event IS NOT NULL
GROUP BY 1
