SELECT * EXCLUDE (line_id, delivery_date), line_id
FROM (${typed_feed_rows}) ANTI JOIN staged_orders USING (order_id)
WHERE product_id IN ('P006', 'P007', 'P008', 'P009', 'P010') AND line_id IN (
    SELECT line_id FROM (SELECT * REPLACE ('P001' AS product_id) FROM (${typed_feed_rows}))
    WHERE ${is_valid_order}
)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_date DESC, line_id DESC) = 1
