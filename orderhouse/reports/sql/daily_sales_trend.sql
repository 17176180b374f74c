WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE)
        AS order_date
    FROM fact_orders
),
days AS (
    SELECT order_date, count(order_id) AS order_count,
           CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_amount
    FROM calendar LEFT JOIN fact_orders USING (order_date)
    GROUP BY order_date
)
SELECT *,
       CAST(sum(total_amount) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS BIGINT)
           AS trailing_7_day_amount,
       CAST(sum(total_amount) OVER (PARTITION BY last_day(order_date) ORDER BY order_date)
            AS BIGINT) AS month_to_date_amount
FROM days
