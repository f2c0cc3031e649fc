-- uses: current_orders
SELECT *, median(dose) OVER (PARTITION BY item, unit) AS median_dose
FROM (
    SELECT wonumber, employeenumber, lower(rtrim(itemdescription, ' ')) AS item,
           lower(rtrim(useunit, ' ')) AS unit, materialquantity, measurement,
           materialquantity * 1000 / measurement AS dose
    FROM material_lines JOIN current_orders ON woheaderid = wonumber
    WHERE unit IS NOT NULL AND isfinite(materialquantity) AND materialquantity > 0
      AND measurement > 0
      AND item IN ('fertilizer (46-0-0)', 'bifenthrin', 'tengard/t&s', 'bayleton', 'carbaryl')
)
QUALIFY dose > 3 * median_dose
