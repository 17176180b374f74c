SELECT * REPLACE (${typed_cells}) FROM order_feed
