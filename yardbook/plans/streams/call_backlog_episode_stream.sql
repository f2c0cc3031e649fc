-- uses: usable_polls
WITH marked AS (
    SELECT site, captured_at, grp_queue_calls,
           coalesce(captured_at > lag(captured_at) OVER (PARTITION BY site ORDER BY captured_at)
                                  + INTERVAL 12 MINUTE, true) AS starts
    FROM usable_polls
    WHERE grp_queue_calls > total_agents
)
SELECT site, min(captured_at) AS started_at, max(captured_at) AS ended_at, count(*) AS polls,
       max(grp_queue_calls) AS peak_waiting
FROM (SELECT *, count_if(starts) OVER (PARTITION BY site ORDER BY captured_at) AS episode
      FROM marked)
GROUP BY site, episode
