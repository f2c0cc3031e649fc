SELECT branch, file_date, count(*) AS row_count, min(completeddate) AS first_date,
       max(completeddate) AS last_date,
       (SELECT min(completeddate) FROM work_orders) AS history_first,
       (SELECT max(completeddate) FROM work_orders) AS history_last,
       count(*) FILTER (completeddate < file_date) AS late_rows,
       count(*) FILTER (completeddate > file_date + 6) AS future_rows,
       count(*) - count(completeddate) AS undated_rows
FROM work_orders
GROUP BY branch, file_date
