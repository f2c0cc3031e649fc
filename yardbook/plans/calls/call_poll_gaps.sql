-- uses: usable_polls
SELECT *, date_sub('second', gap_start, gap_end) AS gap_seconds,
       (SELECT count(DISTINCT poll_id) FROM call_payloads p
        WHERE p.site = g.site AND captured_at > gap_start AND captured_at < gap_end) AS failed_polls
FROM (SELECT site, lag(captured_at) OVER (PARTITION BY site ORDER BY captured_at) AS gap_start,
             captured_at AS gap_end
      FROM usable_polls) g
WHERE gap_end > gap_start + INTERVAL 450 SECOND
