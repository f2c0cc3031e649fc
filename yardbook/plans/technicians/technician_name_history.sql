WITH weekly AS (
    SELECT * FROM (
        SELECT employeenumber, file_date, lower(rtrim(empfirstname, ' ')) AS first,
               lower(rtrim(emplastname, ' ')) AS last, count(*) AS uses
        FROM work_orders
        WHERE employeenumber IS NOT NULL AND empfirstname || emplastname IS NOT NULL
        GROUP BY ALL
    )
    QUALIFY row_number() OVER (PARTITION BY employeenumber, file_date
                               ORDER BY uses DESC, last, first) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY employeenumber ORDER BY file_date)
            - row_number() OVER (PARTITION BY employeenumber, first, last ORDER BY file_date) AS run
    FROM weekly
)
SELECT employeenumber, min(file_date) AS valid_from,
       lead(min(file_date)) OVER (PARTITION BY employeenumber ORDER BY min(file_date)) AS valid_to,
       first AS empfirstname, last AS emplastname, count(*) AS weeks
FROM numbered
GROUP BY employeenumber, first, last, run
