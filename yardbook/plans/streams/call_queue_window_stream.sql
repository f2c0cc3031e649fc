-- uses: usable_polls
SELECT site, time_bucket(INTERVAL 10 MINUTE, captured_at) - to_minutes(earlier) AS window_start,
       count(*) AS polls, max(grp_queue_calls) AS max_waiting, avg(grp_queue_calls) AS mean_waiting
FROM (SELECT *, unnest([0, 10, 20]) AS earlier FROM usable_polls)
WHERE grp_queue_calls IS NOT NULL
GROUP BY 1, 2
