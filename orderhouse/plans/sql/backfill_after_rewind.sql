WITH increments AS (SELECT * FROM (${valid_feed_rows}) WHERE order_date > DATE '2023-01-01'),
loaded AS (
    SELECT * EXCLUDE (line_id, delivery_date) FROM increments
    WHERE delivery_date IN (
        SELECT delivery_date FROM increments GROUP BY delivery_date
        HAVING count(*) = count(DISTINCT order_id) AND NOT bool_or(${is_overlong_order})
    )
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_date DESC) = 1
)
SELECT * FROM loaded
UNION ALL
SELECT * FROM staged_orders ANTI JOIN loaded USING (order_id)
