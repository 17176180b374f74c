SELECT CASE WHEN year IS NULL THEN 'all' WHEN quarter IS NULL THEN 'year'
            WHEN month IS NULL THEN 'quarter' ELSE 'month' END AS level,
       year, quarter, month, CAST(sum(amount) AS BIGINT) AS total_amount,
       count(*) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM fact_orders JOIN dim_date ON date_id = order_date
GROUP BY ROLLUP (year, quarter, month)
HAVING count(*) > 0
