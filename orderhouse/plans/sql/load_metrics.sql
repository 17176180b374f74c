WITH valid AS (${valid_feed_rows}),
runs AS (${load_runs}),
new_orders AS (
    SELECT delivery_date, count(*) AS copies,
           CAST(copies > 1 AS INTEGER)
           + count(*) FILTER (length(order_id) > 20) + count(*) FILTER (length(customer_id) > 10)
           + count(*) FILTER (length(customer_name) > 100)
           + count(*) FILTER (length(product_name) > 100) AS failed
    FROM valid JOIN runs USING (delivery_date)
    WHERE order_date > since
    GROUP BY delivery_date, order_id
),
counts AS (
    SELECT *,
        (SELECT count(*) FROM order_feed WHERE delivery_date = r.delivery_date) AS extracted_rows,
        (SELECT count(*) FROM valid WHERE delivery_date = r.delivery_date) AS valid_rows,
        (SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) FROM new_orders
         WHERE delivery_date = r.delivery_date) AS new_rows,
        (SELECT CAST(coalesce(sum(failed), 0) AS BIGINT) FROM new_orders
         WHERE delivery_date = r.delivery_date) AS failures
    FROM runs r
)
SELECT delivery_date, outcome, extracted_rows, extracted_rows - valid_rows AS rejected_rows,
       valid_rows - new_rows AS late_rows, new_rows, failures,
       NULLIF(watermark, DATE '-infinity') AS watermark, inserted_rows, updated_rows
FROM counts JOIN (
    SELECT delivery_date, CAST(sum(inserted_rows) AS BIGINT) AS inserted_rows,
           CAST(sum(updated_rows) AS BIGINT) AS updated_rows
    FROM (${load_rows_affected})
    GROUP BY delivery_date
) USING (delivery_date)
