SELECT (row_number() OVER (ORDER BY sum(total_sale) DESC NULLS LAST, region NULLS LAST))::INTEGER
           AS position,
       region, sum(total_sale)::DECIMAL(28, 2) AS total_sales
FROM equipment_sales
GROUP BY region
