SELECT sum(total_sale)::DECIMAL(28, 2) AS total_revenue,
       avg(unit_price)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_unit_price,
       (
           SELECT product_type FROM equipment_sales GROUP BY product_type
           ORDER BY sum(total_sale) DESC NULLS LAST, product_type NULLS LAST LIMIT 1
       ) AS top_product
FROM equipment_sales
