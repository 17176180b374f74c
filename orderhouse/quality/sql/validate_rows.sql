SELECT * EXCLUDE (delivery_date) FROM (${valid_feed_rows})
