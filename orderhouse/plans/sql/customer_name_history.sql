WITH days AS (
    SELECT customer_id, order_date, arg_max(customer_name, order_id) AS customer_name
    FROM (${complete_staged_orders}) GROUP BY ALL
),
starts AS (
    SELECT * FROM days
    QUALIFY customer_name IS DISTINCT FROM
            lag(customer_name) OVER (PARTITION BY customer_id ORDER BY order_date)
)
SELECT customer_id, CAST(row_number() OVER by_day AS INTEGER) AS version_no, customer_name,
       order_date AS valid_from, lead(order_date) OVER by_day AS valid_to
FROM starts
WINDOW by_day AS (PARTITION BY customer_id ORDER BY order_date)
