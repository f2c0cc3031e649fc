-- uses: usable_polls
SELECT poll_id, agent_no, site, captured_at, agent.*, group_name, group_id, total_agents,
       grp_calls_abandoned, grp_queue_calls, grp_queue_calls_total
FROM (SELECT *, unnest(agents) AS agent, generate_subscripts(agents, 1)::INTEGER AS agent_no
      FROM usable_polls)
