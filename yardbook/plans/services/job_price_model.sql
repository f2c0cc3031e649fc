-- uses: current_orders
WITH jobs AS (
    FROM current_orders WHERE service IS NOT NULL AND completedamount > 0 AND measurement > 0
), lines AS (
    SELECT service, count(*) AS training_jobs,
           CASE WHEN count(DISTINCT measurement) > 1 THEN regr_slope(completedamount, measurement)
                ELSE 0 END AS slope,
           avg(completedamount) - slope * avg(measurement) AS intercept
    FROM jobs
    GROUP BY service
)
SELECT woheaderid, service, completedamount, intercept + slope * measurement AS expected_amount,
       1000 * slope AS dollar_per_1000_sqft, training_jobs
FROM jobs JOIN lines USING (service)
