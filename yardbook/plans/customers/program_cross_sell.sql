-- uses: program_rows
WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY month, category) AS holders,
           count(DISTINCT accountid) OVER (PARTITION BY month) AS accounts
    FROM (SELECT DISTINCT month, accountid, category FROM program_rows
          WHERE held AND accountid <> 0 AND programcategory <> '0')
)
SELECT month, a.category, b.category AS other_category, a.holders, count(*) AS both_holders,
       both_holders / a.holders AS confidence, confidence / (b.holders / b.accounts) AS lift
FROM holdings a JOIN holdings b USING (month, accountid)
WHERE a.category <> b.category
GROUP BY 1, 2, 3, 4, b.holders, b.accounts
