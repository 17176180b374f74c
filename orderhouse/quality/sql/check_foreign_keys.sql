SELECT order_id, 'dim_customer' AS dimension_name, customer_id AS missing_key
FROM fact_orders ANTI JOIN dim_customer USING (customer_id)
UNION ALL
SELECT order_id, 'dim_product', product_id
FROM fact_orders ANTI JOIN dim_product USING (product_id)
UNION ALL
SELECT order_id, 'dim_date', CAST(order_date AS VARCHAR)
FROM fact_orders ANTI JOIN dim_date ON order_date = date_id
