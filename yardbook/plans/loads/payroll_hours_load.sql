WITH headers AS (
    SELECT branch, file_date,
           [1, 3, 6, 7] || [7 + list_position(cells[8:], heading) FOR heading IN
               ['TUE', 'WED', 'THU', 'FRI', 'SAT', 'REG', 'OT1', 'OT2', 'OT3', 'UNPAID', 'TOTAL']
           ] AS places
    FROM payroll_sheet_rows
    WHERE row_no = 3
), picked AS (
    SELECT branch, file_date,
           [CASE WHEN coalesce(cells[p], '') IN ('', 'NA', 'N/A', '#N/A', 'NULL', 'NaN') THEN '0'
                 ELSE cells[p] END FOR p IN places] AS texts
    FROM payroll_sheet_rows JOIN headers USING (branch, file_date)
    WHERE list_count(places) = 15 AND row_no > 3
    QUALIFY row_no < max(row_no) OVER (PARTITION BY branch, file_date)
), parsed AS (
    SELECT *, [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
               FOR t IN texts[3:]] AS h
    FROM picked
)
SELECT texts[1] AS emp_code, texts[2] AS name, h[1] AS sun, h[2] AS mon, h[3] AS tue, h[4] AS wed,
       h[5] AS thur, h[6] AS fri, h[7] AS sat, h[8] AS reg, h[9] AS ot1, h[10] AS ot2,
       h[11] AS ot3, h[12] AS unpaid, h[13] AS total, file_date + 6 AS end_of_week,
       file_date AS start_of_week, file_date AS lastupdateddate, branch
FROM parsed
QUALIFY min(list_count(h)) OVER (PARTITION BY branch, file_date) = 13
