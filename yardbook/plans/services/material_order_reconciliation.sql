-- uses: current_orders
SELECT coalesce(o.woheaderid, wonumber) AS woheaderid, count(wonumber) AS line_count,
       count(*) FILTER (accountnum <> accountid) AS account_mismatches,
       count(*) FILTER (l.completeddate <> o.completeddate) AS date_mismatches,
       CASE WHEN count(o.woheaderid) = 0 THEN 'no_order'
            WHEN line_count = 0 THEN 'no_materials'
            WHEN account_mismatches > 0 OR date_mismatches > 0 THEN 'mismatch'
            ELSE 'ok' END AS status
FROM current_orders o
FULL JOIN (FROM material_lines WHERE wonumber IS NOT NULL) l ON wonumber = o.woheaderid
GROUP BY 1
