SELECT * FROM (${typed_feed_rows}) WHERE ${is_valid_order}
