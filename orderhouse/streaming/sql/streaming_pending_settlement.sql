WITH pending AS (
    SELECT * FROM order_changes WHERE status = 'pending'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, change_id) = 1
)
SELECT p.order_id, p.updated_at AS pending_at,
       c.status AS settled_status, c.updated_at AS settled_at
FROM pending p LEFT JOIN order_changes c
  ON c.order_id = p.order_id AND c.status IN ('completed', 'cancelled')
 AND (c.updated_at, c.change_id) > (p.updated_at, p.change_id)
QUALIFY row_number() OVER (PARTITION BY p.order_id ORDER BY c.updated_at, c.change_id) = 1
