-- uses: landed_exports
SELECT file_path, branch, feed, file_date, modified_at,
       file_date + if(is_weekly, INTERVAL '10 days 6 hours', INTERVAL '1 month 1 day 6 hours')
           AS scheduled_run,
       (modified_at::DATE - scheduled_run::DATE)::INTEGER AS days_late
FROM landed_exports
WHERE modified_at > scheduled_run
