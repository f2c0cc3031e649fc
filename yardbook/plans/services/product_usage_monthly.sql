SELECT branch, date_trunc('month', completeddate)::DATE AS month,
       lower(rtrim(itemdescription, ' ')) AS item, lower(rtrim(useunit, ' ')) AS unit,
       count(*) AS line_count, count(DISTINCT accountnum) AS accounts,
       count(DISTINCT completeddate) AS days_used,
       sum(if(isfinite(materialquantity), materialquantity, 0)::VARCHAR::DECIMAL(18, 3))
           ::DECIMAL(18, 3) AS quantity
FROM (SELECT DISTINCT * FROM material_lines)
WHERE completeddate IS NOT NULL AND itemdescription IS NOT NULL
GROUP BY 1, 2, 3, 4
