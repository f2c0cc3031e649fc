-- uses: payroll_hours_load
SELECT branch, start_of_week, emp_code, name,
       list_sum([sun, mon, tue, wed, thur, fri, sat]::VARCHAR[]::DECIMAL(18, 2)[])::DECIMAL(18, 2)
           AS day_hours,
       list_sum([reg, ot1, ot2, ot3, unpaid]::VARCHAR[]::DECIMAL(18, 2)[])::DECIMAL(18, 2)
           AS category_hours,
       total::VARCHAR::DECIMAL(18, 2) AS stated_hours
FROM payroll_hours_load
WHERE day_hours <> stated_hours OR category_hours <> stated_hours
