SELECT product_id, product_name, unit_price, count(*) AS order_count,
       min(order_date) AS first_date, max(order_date) AS last_date,
       count(*) OVER (PARTITION BY product_id) AS variant_count
FROM (${complete_staged_orders})
GROUP BY product_id, product_name, unit_price
QUALIFY variant_count > 1
