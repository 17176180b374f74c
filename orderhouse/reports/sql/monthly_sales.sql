SELECT year, month, CAST(sum(amount) AS BIGINT) AS total_amount, count(*) AS order_count
FROM fact_orders JOIN dim_date ON date_id = order_date
GROUP BY ALL
ORDER BY year, month
