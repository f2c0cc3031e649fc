-- One row per poll with its first incoming group and its status.
SELECT poll_id, site, captured_at, deliveries, queue,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN content IS NULL THEN 'malformed'
            WHEN queue.grp_name IS NULL THEN 'no_group'
            WHEN queue.grp_stats[1] IS NULL OR queue.agents IS NULL THEN 'incomplete'
            ELSE 'ok' END AS status
FROM (
    SELECT *, [g FOR g IN content IF lower(g.grp_name) = 'incoming'][1] AS queue
    FROM (
        SELECT poll_id, site, captured_at, http_status, count(*) AS deliveries,
               from_json(CASE WHEN json_valid(body) THEN body END, '{"content": [{
                   "grp_id": "VARCHAR", "grp_name": "VARCHAR", "grp_agents_total": "BIGINT",
                   "grp_stats": [{"grp_calls_abandoned": "BIGINT", "grp_queue_calls": "BIGINT",
                                  "grp_queue_calls_total": "BIGINT"}],
                   "agents": [{"agt_id": "VARCHAR", "agt_name": "VARCHAR",
                               "agt_presence_usr": "VARCHAR", "agt_presence_agt": "VARCHAR",
                               "agt_calls_answered": "BIGINT", "agt_calls_inbound": "BIGINT",
                               "agt_calls_outgoing": "BIGINT", "agt_calls_total": "BIGINT"}]
               }]}').content AS content
        FROM call_payloads
        GROUP BY poll_id, site, captured_at, http_status, body
    )
)
