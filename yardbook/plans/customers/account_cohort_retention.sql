-- uses: program_rows
WITH active AS (
    SELECT DISTINCT accountid, month FROM program_rows WHERE accountid <> 0 AND held
), cohorts AS (
    SELECT accountid, min(month) AS cohort_month FROM active GROUP BY accountid
)
SELECT cohort_month, m.month, count(*) AS cohort_size, count(a.accountid) AS active_accounts,
       active_accounts / cohort_size AS retention
FROM cohorts c
JOIN (SELECT DISTINCT month FROM program_rows) m ON m.month >= cohort_month
LEFT JOIN active a ON a.accountid = c.accountid AND a.month = m.month
GROUP BY 1, 2
