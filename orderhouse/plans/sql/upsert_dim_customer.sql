WITH source AS (
    SELECT customer_id, customer_name FROM (${complete_staged_orders})
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) = 1
)
SELECT s.*, CASE WHEN t.customer_id IS NULL THEN 'inserted'
                 WHEN s IS DISTINCT FROM t THEN 'updated' ELSE 'unchanged' END AS action
FROM source s LEFT JOIN dim_customer t ON t.customer_id = s.customer_id
UNION ALL
SELECT *, 'kept' FROM dim_customer ANTI JOIN source USING (customer_id)
