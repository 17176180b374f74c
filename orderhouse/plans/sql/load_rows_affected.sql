WITH runs AS (${load_runs}),
complete AS (${complete_orders_after_each_load}),
-- Every row that each table is given: its stored ones in run 0, and those that each load upserts.
staging AS (
    SELECT 0 AS run_no, * FROM staged_orders
    UNION ALL
    SELECT run_no, v.* EXCLUDE (line_id, delivery_date)
    FROM (${valid_feed_rows}) v JOIN runs r ON r.delivery_date = v.delivery_date
    WHERE outcome = 'loaded' AND order_date > since
),
facts AS (
    SELECT 0 AS run_no, * FROM fact_orders UNION ALL SELECT run_no, ${fact_columns} FROM complete
),
customers AS (
    SELECT 0 AS run_no, * FROM dim_customer
    UNION ALL
    SELECT run_no, customer_id, customer_name FROM complete
    QUALIFY row_number() OVER (
        PARTITION BY run_no, customer_id ORDER BY order_date DESC, order_id DESC) = 1
),
products AS (
    SELECT 0 AS run_no, * FROM dim_product
    UNION ALL
    SELECT run_no, product_id, product_name, unit_price FROM complete
    QUALIFY row_number() OVER (
        PARTITION BY run_no, product_id ORDER BY order_date DESC, order_id DESC) = 1
),
dates AS (SELECT 0 AS run_no, date_id FROM dim_date UNION SELECT run_no, order_date FROM complete),
written (table_name, run_no, id, content) AS (
    SELECT 'staged_orders', run_no, order_id, json_array(
        customer_id, customer_name, product_id, product_name, quantity, unit_price, order_date,
        status
    ) FROM staging
    UNION ALL
    SELECT 'fact_orders', run_no, order_id,
           json_array(customer_id, product_id, order_date, quantity, unit_price, amount, status)
    FROM facts
    UNION ALL
    SELECT 'dim_customer', run_no, customer_id, json_array(customer_name) FROM customers
    UNION ALL
    SELECT 'dim_product', run_no, product_id, json_array(product_name, unit_price) FROM products
    UNION ALL
    SELECT 'dim_date', run_no, CAST(date_id AS VARCHAR), json_array() FROM dates
),
compared AS (
    SELECT *, lag(content) OVER (PARTITION BY table_name, id ORDER BY run_no) AS earlier
    FROM written
)
SELECT delivery_date, t.table_name,
       count(*) FILTER (c.run_no = r.run_no AND earlier IS NULL) AS inserted_rows,
       count(*) FILTER (c.run_no = r.run_no AND earlier <> content) AS updated_rows,
       count(id) FILTER (earlier IS NULL) AS total_rows
FROM runs r
CROSS JOIN (
    VALUES ('staged_orders'), ('fact_orders'), ('dim_customer'), ('dim_product'), ('dim_date')
) t (table_name)
LEFT JOIN compared c ON c.table_name = t.table_name AND c.run_no <= r.run_no
GROUP BY delivery_date, t.table_name
