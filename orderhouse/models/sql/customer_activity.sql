SELECT customer_id,
       CAST((SELECT max(order_date) FROM fact_orders) - max(order_date) AS INTEGER) AS recency_days,
       count(*) AS order_count, CAST(sum(amount) AS BIGINT) AS total_amount
FROM fact_orders
WHERE status = 'completed'
GROUP BY customer_id
