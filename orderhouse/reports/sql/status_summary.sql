SELECT status, count(*) AS order_count, CAST(sum(amount) AS BIGINT) AS total_amount
FROM fact_orders
GROUP BY ALL
ORDER BY order_count DESC, status
