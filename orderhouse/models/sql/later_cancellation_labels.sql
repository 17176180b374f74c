SELECT order_id, CASE status WHEN 'cancelled' THEN 1 WHEN 'completed' THEN 0 END AS label
FROM fact_orders
WHERE order_date > DATE '2023-01-01'
