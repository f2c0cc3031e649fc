-- uses: program_rows
SELECT month, category, sum(prgcountstart)::DECIMAL(18, 2) AS programs_start,
       sum(prgcountbetween)::DECIMAL(18, 2) AS programs_added,
       sum(prgcountcancelbetween)::DECIMAL(18, 2) AS programs_cancelled,
       sum(prgcountend)::DECIMAL(18, 2) AS programs_end,
       (sum(annualbetween) - sum(annualcancelbetween))::DECIMAL(18, 2) AS net_annual,
       programs_cancelled / nullif(programs_start, 0) AS churn_rate,
       sum(annualcancelbetween) / nullif(sum(annualstart), 0) AS value_churn_rate
FROM program_rows
GROUP BY 1, 2
