SELECT customer_id, customer_name, count(*) AS order_count,
       CAST(sum(amount) AS BIGINT) AS total_amount,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       rank() OVER (ORDER BY sum(amount) DESC) AS sales_rank
FROM fact_orders LEFT JOIN dim_customer USING (customer_id)
GROUP BY customer_id, customer_name
