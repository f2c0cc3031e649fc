-- The current orders, with text in compared form and the amount in cents.
-- uses: work_order_upsert
SELECT * REPLACE (lower(rtrim(service, ' ')) AS service, lower(rtrim(routename, ' ')) AS routename),
       date_trunc('month', completeddate)::DATE AS month,
       coalesce(completedamount, 0)::VARCHAR::DECIMAL(18, 2) AS amount
FROM work_order_upsert
