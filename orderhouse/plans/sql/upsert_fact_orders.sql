WITH source AS (SELECT ${fact_columns} FROM (${complete_staged_orders}))
SELECT s.*, CASE WHEN t.order_id IS NULL THEN 'inserted'
                 WHEN s IS DISTINCT FROM t THEN 'updated' ELSE 'unchanged' END AS action
FROM source s LEFT JOIN fact_orders t ON t.order_id = s.order_id
UNION ALL
SELECT *, 'kept' FROM fact_orders ANTI JOIN source USING (order_id)
