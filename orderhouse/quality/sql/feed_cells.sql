-- One row per feed row and order column, with the cell's text and whether it could be typed.
SELECT raw.line_id, raw.delivery_date, raw.order_id,
       unnest(range(9)) AS field_no,
       unnest(['order_id', 'customer_id', 'customer_name', 'product_id', 'product_name',
               'quantity', 'unit_price', 'order_date', 'status']) AS column_name,
       unnest([raw.order_id, raw.customer_id, raw.customer_name, raw.product_id, raw.product_name,
               raw.quantity, raw.unit_price, raw.order_date, raw.status]) AS cell,
       unnest([true, true, true, true, true, typed.quantity IS NOT NULL,
               typed.unit_price IS NOT NULL, typed.order_date IS NOT NULL, true]) AS readable,
       unnest([NULL, NULL, NULL, NULL, NULL, typed.quantity, typed.unit_price]) AS number
FROM order_feed raw JOIN (${typed_feed_rows}) typed USING (line_id)
