SELECT * EXCLUDE (failed) FROM (${export_check_outcomes}) WHERE failed
UNION ALL
SELECT order_id, 'order_id', 'unique', order_id
FROM order_export GROUP BY order_id HAVING count(order_id) > 1
