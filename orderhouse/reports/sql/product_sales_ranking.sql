SELECT product_name, CAST(sum(amount) AS BIGINT) AS total_amount,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_orders JOIN dim_product USING (product_id)
GROUP BY ALL
ORDER BY total_amount DESC, product_name
