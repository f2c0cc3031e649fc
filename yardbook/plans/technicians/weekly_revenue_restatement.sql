-- uses: work_order_load
WITH filed AS (
    SELECT employeenumber, lastupdateddate AS filed_week,
           coalesce(completeddate - dayofweek(completeddate)::INTEGER, lastupdateddate) AS true_week,
           coalesce(completedamount::VARCHAR::DECIMAL(18, 2), 0) AS amount,
           woheaderid IS NULL OR 1 = row_number() OVER (
               PARTITION BY woheaderid
               ORDER BY lastupdateddate DESC, completeddate DESC, completedamount DESC,
                        employeenumber DESC) AS stands
    FROM work_order_load
), entries AS (
    SELECT filed_week AS week, employeenumber, amount AS given, if(stands, 0, amount) AS replaced,
           if(stands AND true_week <> filed_week, amount, 0) AS lost, 0 AS gained
    FROM filed
    UNION ALL
    SELECT true_week, employeenumber, 0, 0, 0, amount
    FROM filed
    WHERE stands AND true_week <> filed_week
)
SELECT week, employeenumber, sum(given)::DECIMAL(18, 2) AS reported,
       sum(replaced)::DECIMAL(18, 2) AS superseded, sum(lost)::DECIMAL(18, 2) AS moved_out,
       sum(gained)::DECIMAL(18, 2) AS moved_in,
       sum(given - replaced - lost + gained)::DECIMAL(18, 2) AS restated
FROM entries
GROUP BY ALL
