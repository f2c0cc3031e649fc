-- uses: work_order_load
SELECT woheaderid, completeddate, completedamount, employeenumber, accountid, measurement,
       prodamount, eventname, routename, branch, service, lastupdateddate,
       min(lastupdateddate) OVER (PARTITION BY woheaderid) AS first_week
FROM work_order_load
WHERE woheaderid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY woheaderid
    ORDER BY lastupdateddate DESC, completeddate DESC, completedamount DESC, employeenumber DESC,
             accountid DESC, measurement DESC, prodamount DESC, eventname DESC, routename DESC,
             branch DESC) = 1
