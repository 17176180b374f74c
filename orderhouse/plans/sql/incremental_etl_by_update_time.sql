WITH loaded AS (
    SELECT * EXCLUDE (change_id, updated_at), updated_at FROM order_changes
    WHERE CAST(timezone('UTC', updated_at) AS DATE)
          > coalesce((${stored_watermark}), DATE '-infinity')
      AND ${is_valid_order}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
)
SELECT * FROM loaded
UNION ALL
SELECT *, NULL FROM staged_orders ANTI JOIN loaded USING (order_id)
