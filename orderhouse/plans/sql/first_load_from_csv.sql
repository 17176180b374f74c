WITH valid AS (SELECT * FROM (${csv_scan}) WHERE ${is_valid_order}),
loaded AS (
    SELECT * EXCLUDE (file_id, record_no) FROM valid
    WHERE file_id IN (
        SELECT file_id FROM valid GROUP BY file_id
        HAVING count(*) = count(DISTINCT order_id) AND NOT bool_or(${is_overlong_order})
    )
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id DESC) = 1
)
SELECT * REPLACE (
    first(customer_name) OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC)
        AS customer_name,
    first(product_name) OVER (PARTITION BY product_id ORDER BY order_date DESC, order_id DESC)
        AS product_name
), CAST(quantity AS BIGINT) * unit_price AS amount
FROM loaded
