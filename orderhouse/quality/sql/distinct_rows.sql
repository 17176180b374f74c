SELECT *, count(order_id) OVER (PARTITION BY order_id) > 1 AS conflicting
FROM (SELECT *, count(*) AS copies FROM order_export GROUP BY ALL)
