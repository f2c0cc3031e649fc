-- uses: mapped_events
SELECT accountid, woheaderid, routename, description, eventname, completeddate,
       CASE WHEN isfinite(measurement) THEN measurement END AS measurement,
       employeenumber, empfirstname, emplastname,
       CASE WHEN isfinite(completedamount) THEN completedamount END AS completedamount,
       CASE WHEN isfinite(prodamount) THEN prodamount END AS prodamount,
       emailaddress, branch, file_date AS lastupdateddate,
       CASE WHEN woheaderid IS NULL THEN NULL
            WHEN event IS NOT NULL THEN service_type
            WHEN eventname ILIKE '%lawn%' THEN 'Lawn'
            WHEN eventname ILIKE '%flowerbed%' THEN 'Flowerbed'
            WHEN eventname ILIKE '%pest%' THEN 'Pest'
            WHEN eventname ILIKE '%tree%' THEN 'Tree'
            ELSE 'other' END AS service
FROM work_orders
LEFT JOIN mapped_events ON event = lower(rtrim(eventname, ' '))
