WITH period AS (SELECT max(order_date) - 27 AS first_day FROM fact_orders),
days AS (
    SELECT product_id,
           (SELECT first_day FROM period) + CAST(unnest(range(28)) AS INTEGER) AS order_date
    FROM fact_orders
    GROUP BY product_id
    HAVING min(fact_orders.order_date) < (SELECT first_day FROM period)
)
SELECT product_id, order_date AS forecast_date,
       CAST(coalesce(sum(quantity) FILTER (status <> 'cancelled'), 0) AS BIGINT) AS actual_units
FROM days LEFT JOIN fact_orders USING (product_id, order_date)
GROUP BY ALL
