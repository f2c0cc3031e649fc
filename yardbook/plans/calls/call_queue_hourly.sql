-- uses: usable_polls
WITH steps AS (
    SELECT site, date_trunc('hour', captured_at) AS hour_start,
           grp_queue_calls_total AS q, lag(grp_queue_calls_total IGNORE NULLS) OVER day AS last_q,
           grp_calls_abandoned AS a, lag(grp_calls_abandoned IGNORE NULLS) OVER day AS last_a
    FROM (FROM usable_polls QUALIFY poll_id = max(poll_id) OVER (PARTITION BY site, captured_at))
    WINDOW day AS (PARTITION BY site, captured_at::DATE ORDER BY captured_at)
)
SELECT site, hour_start, count(*) AS polls,
       coalesce(sum(if(q < last_q, q, q - coalesce(last_q, 0))), 0)::BIGINT AS queued,
       coalesce(sum(if(a < last_a, a, a - coalesce(last_a, 0))), 0)::BIGINT AS abandoned,
       abandoned / nullif(queued, 0) AS abandon_rate
FROM steps
GROUP BY 1, 2
