SELECT line_id, delivery_date, v.order_id, v.order_date,
       CASE WHEN s.order_id IS NULL THEN 'missing' ELSE 'changed' END AS kind,
       CAST((${stored_watermark}) - v.order_date AS INTEGER) AS days_behind
FROM (${valid_feed_rows}) v LEFT JOIN staged_orders s ON s.order_id = v.order_id
WHERE v.order_date <= (${stored_watermark})
  AND (s.customer_id = v.customer_id AND s.customer_name = v.customer_name
       AND s.product_id = v.product_id AND s.product_name = v.product_name
       AND s.quantity = v.quantity AND s.unit_price = v.unit_price
       AND s.order_date = v.order_date AND s.status = v.status) IS NOT TRUE
