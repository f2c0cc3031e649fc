-- Work orders with their technician's name as it is compared with the payroll.
-- uses: work_order_load
SELECT *,
       lower(rtrim(emplastname || '-' || empfirstname, ' ')) AS technician,
       lower(rtrim(emplastname, ' ')) AS last_name,
       lower(rtrim(CASE WHEN regexp_matches(empfirstname, '\p{L}')
                        THEN regexp_extract(empfirstname, '(?s)\p{L}.*')
                        ELSE left(rtrim(empfirstname, ' '), -1) END, ' ')) AS first_name
FROM work_order_load
