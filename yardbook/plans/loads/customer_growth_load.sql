SELECT coalesce(accountid, 0) AS accountid, coalesce(programcategory, '0') AS programcategory,
       CASE WHEN isfinite(COLUMNS('(start|between|end)$')) THEN COLUMNS('(start|between|end)$')
            ELSE 0 END,
       branch, file_date AS lastupdateddate
FROM customer_growth_rows
WHERE day(file_date) = 1
QUALIFY file_name = max(file_name) OVER (PARTITION BY branch, file_date)
