-- The loaded growth rows with their month, their category and their measures to two places.
-- uses: customer_growth_load
SELECT branch, accountid, programcategory, lower(rtrim(programcategory, ' ')) AS category,
       lastupdateddate AS month, prgcountend > 0 AS held,
       COLUMNS('^(prgcount|annual).*')::VARCHAR::DECIMAL(18, 2)
FROM customer_growth_load
