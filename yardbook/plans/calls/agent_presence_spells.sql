-- uses: agent_readings
WITH marked AS (
    SELECT site, agt_id, captured_at, agt_presence_agt AS presence,
           agt_presence_agt IS DISTINCT FROM lag(agt_presence_agt) OVER agent
           OR coalesce(captured_at > lag(captured_at) OVER agent + INTERVAL 15 MINUTE, true) AS starts
    FROM agent_readings
    WINDOW agent AS (PARTITION BY site, agt_id ORDER BY captured_at)
)
SELECT site, agt_id, min(captured_at) AS started_at, max(captured_at) AS ended_at, presence,
       count(*) AS polls
FROM (SELECT *, count_if(starts) OVER (PARTITION BY site, agt_id ORDER BY captured_at) AS spell
      FROM marked)
GROUP BY site, agt_id, spell, presence
