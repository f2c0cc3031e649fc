-- The report of a run on 2024-06-26.
-- uses: technician_report_history
SELECT * FROM technician_report_history WHERE start_of_week = DATE '2024-06-16'
