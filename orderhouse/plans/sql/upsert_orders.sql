WITH source AS (SELECT * EXCLUDE (change_id, updated_at) FROM (${latest_order_changes}))
SELECT s.*, CASE WHEN t.order_id IS NULL THEN 'inserted'
                 WHEN s IS DISTINCT FROM t THEN 'updated' ELSE 'unchanged' END AS action
FROM source s LEFT JOIN staged_orders t ON t.order_id = s.order_id
UNION ALL
SELECT *, 'kept' FROM staged_orders ANTI JOIN source USING (order_id)
