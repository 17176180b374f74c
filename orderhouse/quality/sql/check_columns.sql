WITH checks (column_name, check_name) AS (
    SELECT column_name, 'not_null' FROM (DESCRIBE order_export)
    UNION ALL
    VALUES ('quantity', 'positive'), ('unit_price', 'positive'),
           ('product_id', 'allowed'), ('status', 'allowed')
)
SELECT column_name, check_name, (SELECT count(*) FROM order_export) AS row_count,
       count(*) FILTER (failed) AS failure_count, failure_count = 0 AS passes
FROM checks LEFT JOIN (${export_check_outcomes}) USING (column_name, check_name)
GROUP BY column_name, check_name
