SELECT DISTINCT change_id, order_id, o.customer_id, o.product_id,
       c.customer_name AS stored_customer_name, p.product_name AS stored_product_name,
       CAST(o.unit_price AS BIGINT) - p.unit_price AS price_difference
FROM order_changes o
LEFT JOIN dim_customer c ON c.customer_id = o.customer_id
LEFT JOIN dim_product p ON p.product_id = o.product_id
