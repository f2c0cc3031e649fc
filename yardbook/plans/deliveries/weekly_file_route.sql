-- uses: landed_exports
SELECT file_path, split_part(file_path, '/', 1) AS branch, feed, file_date AS start_of_week,
       file_date + 6 AS end_of_week
FROM export_files LEFT JOIN landed_exports USING (file_path)
WHERE regexp_matches(file_path, '^[^/]+/weekly/')
