-- uses: named_orders
SELECT DISTINCT lower(rtrim(service, ' ')) AS service, employeenumber, technician, first_name,
       last_name
FROM named_orders
