-- Payroll rows with their name split, and their paid hours to six and to two places.
-- uses: payroll_hours_load
SELECT * EXCLUDE (parts),
       lower(trim(CASE WHEN len(parts) > 1 THEN parts[1] ELSE '' END, ' ')) AS last_name,
       lower(trim(CASE WHEN len(parts) > 1 THEN array_to_string(parts[2:], ',') ELSE parts[1] END,
                  ' ')) AS first_name,
       list_sum([reg, ot1, ot2, ot3]::VARCHAR[]::DECIMAL(24, 6)[]) AS exact_hours,
       list_sum([reg, ot1, ot2, ot3]::VARCHAR[]::DECIMAL(18, 2)[]) AS rounded_hours
FROM (SELECT *, string_split(replace(replace(name, '"', ''), '.', ','), ',') AS parts
      FROM payroll_hours_load)
