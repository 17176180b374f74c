SELECT f.* EXCLUDE (action), customer_name, product_name, p.unit_price AS list_price,
       year, quarter, month
FROM (${upsert_fact_orders}) f
LEFT JOIN (${upsert_dim_customer}) c ON c.customer_id = f.customer_id
LEFT JOIN (${upsert_dim_product}) p ON p.product_id = f.product_id
LEFT JOIN (${upsert_dim_date}) d ON d.date_id = f.order_date
