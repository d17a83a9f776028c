SELECT (row_number() OVER (ORDER BY sum(total_sale) DESC NULLS LAST, sales_rep NULLS LAST))::INTEGER
           AS position,
       sales_rep, count(*) AS num_sales, sum(units_sold)::BIGINT AS total_units,
       sum(total_sale)::DECIMAL(28, 2) AS total_sales
FROM equipment_sales
WHERE sale_date >= DATE '2024-01-01'
GROUP BY sales_rep
QUALIFY position <= 5
