-- uses: landed_exports
SELECT branch, feed AS report, file_date AS month, max(e.file_path) AS file_path,
       arg_max(size_bytes, e.file_path) AS size_bytes, count(*) AS candidates
FROM landed_exports e
WHERE NOT is_weekly
GROUP BY 1, 2, 3
