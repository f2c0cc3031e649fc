-- uses: clean_route_work
SELECT * RENAME (file_date AS lastupdateddate) FROM clean_route_work WHERE day(file_date) = 1
