-- uses: payroll_hours_load
WITH weekly AS (
    SELECT emp_code, start_of_week AS week,
           sum(list_sum([ot1, ot2, ot3]::VARCHAR[]::DECIMAL(18, 2)[])) AS overtime
    FROM (SELECT DISTINCT * FROM payroll_hours_load WHERE emp_code <> '0')
    GROUP BY 1, 2
    HAVING overtime > 0
)
SELECT emp_code, min(week) AS first_week, max(week) AS last_week, count(*) AS weeks,
       sum(overtime)::DECIMAL(18, 2) AS overtime_hours
FROM (SELECT *, week - 7 * row_number() OVER (PARTITION BY emp_code ORDER BY week)::INTEGER AS streak
      FROM weekly)
GROUP BY emp_code, streak
