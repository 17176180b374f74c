WITH ids AS (
    SELECT 'order_export' AS table_name, order_id, count(*) AS copies FROM order_export GROUP BY 2
    UNION ALL
    SELECT 'staged_orders', order_id, count(*) FROM staged_orders GROUP BY 2
    UNION ALL
    VALUES ('order_export', NULL, 0), ('staged_orders', NULL, 0)
)
SELECT table_name, CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(sum(copies) FILTER (order_id IS NULL) AS BIGINT) AS null_ids,
       count(order_id) AS distinct_ids,
       count(order_id) FILTER (copies > 1) AS repeated_ids,
       row_count - null_ids - distinct_ids AS surplus_rows,
       null_ids = 0 AND repeated_ids = 0 AS can_add_key
FROM ids
GROUP BY table_name
