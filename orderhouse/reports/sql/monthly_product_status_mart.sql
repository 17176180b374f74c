SELECT year, month, product_id, product_name, count(*) AS order_count,
       CAST(sum(amount) AS BIGINT) AS total_amount,
       CAST(sum(if(status = 'completed', amount, 0)) AS BIGINT) AS completed_amount,
       CAST(sum(if(status = 'pending', amount, 0)) AS BIGINT) AS pending_amount,
       CAST(sum(if(status = 'cancelled', amount, 0)) AS BIGINT) AS cancelled_amount,
       CAST(sum(CAST(quantity AS BIGINT) * p.unit_price) AS BIGINT) AS list_amount,
       count(*) FILTER (status = 'cancelled') / count(*) AS cancel_rate
FROM fact_orders JOIN dim_product p USING (product_id) JOIN dim_date ON date_id = order_date
GROUP BY ALL
