-- uses: mapped_events
SELECT completeddate, routename, employee, accountnum, wonumber, name, eventname, itemdescription,
       CASE WHEN isfinite(materialquantity) THEN materialquantity END AS materialquantity,
       useunit, branch, file_date AS lastupdateddate,
       CASE WHEN wonumber IS NULL OR eventname || itemdescription || useunit IS NULL THEN NULL
            WHEN event IS NOT NULL THEN lower(service_type)
            WHEN eventname ILIKE '%lawn%' THEN 'Lawn'
            WHEN eventname ILIKE '%flowerbed%' THEN 'Flowerbed'
            WHEN eventname ILIKE '%pest%' THEN 'Pest'
            WHEN eventname ILIKE '%tree%' THEN 'Tree'
            ELSE 'other' END AS service
FROM material_lines
LEFT JOIN mapped_events ON event = lower(rtrim(eventname, ' '))
