-- uses: work_order_load, material_load, customer_growth_load
WITH stored AS (
    SELECT 'work_orders' AS table_name, woheaderid, accountid, branch, lastupdateddate,
           emailaddress AS contact, description
    FROM work_order_load
    UNION ALL
    SELECT 'materials', wonumber, accountnum, branch, lastupdateddate, name, NULL
    FROM material_load
), latest_months AS (
    SELECT accountid, prgcountend
    FROM customer_growth_load
    WHERE accountid <> 0
    QUALIFY lastupdateddate = max(lastupdateddate) OVER (PARTITION BY accountid)
), gone AS (
    SELECT accountid AS gone_id FROM latest_months GROUP BY accountid HAVING max(prgcountend) <= 0
    EXCEPT
    SELECT accountid FROM stored WHERE lastupdateddate >= DATE '2024-07-01' - 60
)
SELECT table_name, woheaderid, accountid, branch, lastupdateddate,
       CASE WHEN gone_id IS NULL THEN contact END AS contact,
       CASE WHEN gone_id IS NULL THEN description END AS description,
       gone_id IS NOT NULL AS former
FROM stored LEFT JOIN gone ON accountid = gone_id
