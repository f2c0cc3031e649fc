-- uses: program_rows
WITH programs AS (
    SELECT branch, accountid, category, month, sum(annualstart) AS opening,
           sum(annualend) AS closing, sum(annualbetween) - sum(annualcancelbetween) AS movement
    FROM program_rows
    WHERE accountid <> 0
    GROUP BY ALL
)
SELECT p.branch, p.accountid, p.category, p.month,
       (p.closing - p.opening - p.movement)::DECIMAL(18, 2) AS movement_gap,
       (p.opening - e.closing)::DECIMAL(18, 2) AS carry_gap
FROM programs p
LEFT JOIN programs e
  ON e.branch = p.branch AND e.accountid = p.accountid AND e.category = p.category
 AND e.month = p.month - INTERVAL 1 MONTH
WHERE movement_gap <> 0 OR carry_gap <> 0
