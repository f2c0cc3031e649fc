-- uses: parsed_polls
SELECT poll_id, site, captured_at, deliveries, status,
       CASE status WHEN 'ok' THEN len(queue.agents)::INTEGER END AS agent_count
FROM parsed_polls
