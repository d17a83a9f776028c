SELECT (SELECT coalesce(max(order_id), 0) FROM equipment_sales)
           + row_number() OVER (ORDER BY entry_id) AS order_id,
       sale_timestamp, (sale_timestamp AT TIME ZONE 'UTC')::DATE AS sale_date,
       sales_rep, region, product_type, units_sold, unit_price,
       (units_sold * unit_price)::DECIMAL(18, 2) AS total_sale
FROM sale_entries
