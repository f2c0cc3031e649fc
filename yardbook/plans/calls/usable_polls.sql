-- The polls that describe the incoming queue in full.
-- uses: parsed_polls
SELECT poll_id, site, captured_at, queue.agents AS agents, queue.grp_name AS group_name,
       queue.grp_id AS group_id, queue.grp_agents_total AS total_agents, unnest(queue.grp_stats[1])
FROM parsed_polls
WHERE status = 'ok'
