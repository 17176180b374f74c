WITH source AS (
    SELECT product_id, product_name, unit_price FROM (${complete_staged_orders})
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY order_date DESC, order_id DESC) = 1
)
SELECT s.*, CASE WHEN t.product_id IS NULL THEN 'inserted'
                 WHEN s IS DISTINCT FROM t THEN 'updated' ELSE 'unchanged' END AS action
FROM source s LEFT JOIN dim_product t ON t.product_id = s.product_id
UNION ALL
SELECT *, 'kept' FROM dim_product ANTI JOIN source USING (product_id)
