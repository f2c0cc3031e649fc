-- uses: material_load
WITH lines AS (
    SELECT lastupdateddate, completeddate, materialquantity::VARCHAR AS quantity,
           try_cast(regexp_extract(employee, '^([0-9]{1,18}) ', 1) AS BIGINT) AS employeenumber,
           lower(rtrim(m.service, ' ')) AS trade, lower(rtrim(itemdescription, ' ')) AS item,
           trade || ': ' || item IN ('lawn: fertilizer (46-0-0)', 'pest: bifenthrin',
               'tree: tengard/t&s', 'tree: bayleton', 'tree: carbaryl') AS tracked,
           CASE WHEN item LIKE '%rate%' THEN quantity::DECIMAL(16, 2) END AS rate
    FROM material_load m
)
SELECT lastupdateddate, employeenumber, trade AS service,
       nullif(round(100 * sum(rate) / count(rate))::BIGINT * 0.01, 0)::DECIMAL(16, 2)
           AS rate_per_day,
       round(coalesce(sum(quantity::DECIMAL(24, 6)) FILTER (tracked AND item <> 'carbaryl'), 0),
             2)::DECIMAL(16, 2) AS gallons,
       count(DISTINCT completeddate) FILTER (tracked) AS tracked_days,
       (round(100 * gallons / nullif(tracked_days, 0))::BIGINT * 0.01)::DECIMAL(16, 2)
           AS gallon_per_day
FROM lines
WHERE trade <> 'flowerbed'
GROUP BY 1, 2, 3
