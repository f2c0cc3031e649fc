-- uses: current_orders
SELECT r.woheaderid, r.accountid, r.completeddate, c.woheaderid AS cause_woheaderid,
       c.employeenumber AS cause_employeenumber,
       (r.completeddate - c.completeddate)::INTEGER AS days_after
FROM (FROM current_orders WHERE eventname ILIKE 'recall%') r
LEFT JOIN (FROM current_orders WHERE eventname NOT ILIKE 'recall%') c
  ON c.accountid = r.accountid AND c.routename = r.routename AND c.service = r.service
 AND c.completeddate < r.completeddate
QUALIFY row_number() OVER (PARTITION BY r.woheaderid
                           ORDER BY c.completeddate DESC, c.woheaderid DESC) = 1
