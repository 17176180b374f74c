SELECT * EXCLUDE (line_id, delivery_date), line_id, delivery_date,
       count(*) OVER (PARTITION BY order_id) AS row_count
FROM (${valid_feed_rows})
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_date DESC, line_id DESC) = 1
