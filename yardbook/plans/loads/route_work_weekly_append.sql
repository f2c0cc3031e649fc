-- uses: clean_route_work
SELECT * EXCLUDE (file_date) FROM clean_route_work WHERE dayofweek(file_date) = 0
UNION ALL
SELECT * EXCLUDE (file_date) FROM clean_route_work WHERE file_date = DATE '2024-06-16'
