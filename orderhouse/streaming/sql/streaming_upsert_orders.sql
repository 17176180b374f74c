SELECT * EXCLUDE (change_id, updated_at), updated_at, change_id
FROM order_changes
WHERE ${is_valid_order}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
