-- uses: work_order_load, material_load
SELECT woheaderid, o.lastupdateddate AS order_week, m.lastupdateddate AS material_week,
       employeenumber, measurement, itemdescription, materialquantity, useunit
FROM work_order_load o JOIN material_load m ON woheaderid = wonumber
WHERE abs(o.lastupdateddate - m.lastupdateddate) <= 14
