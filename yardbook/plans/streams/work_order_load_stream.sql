-- uses: work_order_load
SELECT DISTINCT * FROM work_order_load
