SELECT (sum(total_sale) FILTER (today))::DECIMAL(28, 2) AS today_total_revenue,
       (avg(unit_price) FILTER (today))::DECIMAL(28, 9)::DECIMAL(18, 2) AS today_avg_unit_price,
       count(*) FILTER (today) AS today_transactions,
       sum(total_sale)::DECIMAL(28, 2) AS month_total_revenue,
       avg(unit_price)::DECIMAL(28, 9)::DECIMAL(18, 2) AS month_avg_unit_price,
       count(*) AS month_transactions
FROM (SELECT *, sale_date = DATE '2024-03-12' AS today FROM equipment_sales)
WHERE sale_date >= DATE '2024-03-01'
