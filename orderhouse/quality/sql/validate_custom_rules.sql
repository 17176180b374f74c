SELECT line_id, 'order_id_format' AS rule_name, order_id AS failure_case
FROM order_feed WHERE regexp_full_match(order_id, 'ORD-[0-9]{6,}') IS NOT TRUE
UNION ALL
SELECT line_id, 'customer_id_format', customer_id
FROM order_feed WHERE regexp_full_match(customer_id, 'C-[0-9]{4,}') IS NOT TRUE
UNION ALL
SELECT line_id, 'known_product', product_id
FROM order_feed ANTI JOIN dim_product USING (product_id)
UNION ALL
SELECT line_id, 'not_future', raw.order_date
FROM order_feed raw JOIN (${typed_feed_rows}) typed USING (line_id)
WHERE (typed.order_date <= typed.delivery_date) IS NOT TRUE
