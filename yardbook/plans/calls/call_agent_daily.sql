-- uses: agent_readings
WITH steps AS (
    SELECT site, agt_id, captured_at::DATE AS call_date,
           agt_calls_answered AS a, lag(agt_calls_answered IGNORE NULLS) OVER day AS last_a,
           agt_calls_inbound AS i, lag(agt_calls_inbound IGNORE NULLS) OVER day AS last_i,
           agt_calls_outgoing AS o, lag(agt_calls_outgoing IGNORE NULLS) OVER day AS last_o
    FROM agent_readings
    WINDOW day AS (PARTITION BY site, agt_id, captured_at::DATE ORDER BY captured_at)
)
SELECT site, agt_id, call_date, count(*) AS polls,
       sum(if(a < last_a, a, a - coalesce(last_a, 0)))::BIGINT AS answered,
       sum(if(i < last_i, i, i - coalesce(last_i, 0)))::BIGINT AS inbound,
       sum(if(o < last_o, o, o - coalesce(last_o, 0)))::BIGINT AS outgoing
FROM steps
GROUP BY 1, 2, 3
