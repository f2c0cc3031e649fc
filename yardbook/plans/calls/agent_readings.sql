-- One reading per site, agent and capture time.
-- uses: call_agent_history
SELECT *
FROM call_agent_history
WHERE agt_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site, agt_id, captured_at
                           ORDER BY poll_id DESC, agent_no) = 1
