SELECT sale_date, region, count(*) AS transactions, sum(units_sold)::BIGINT AS total_units,
       sum(total_sale)::DECIMAL(28, 2) AS total_revenue,
       avg(unit_price)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_unit_price
FROM equipment_sales
WHERE sale_date IS NOT NULL
GROUP BY sale_date, region
