-- Select list that turns the empty text cells of an order row into nulls.
NULLIF(order_id, '') AS order_id, NULLIF(customer_id, '') AS customer_id,
NULLIF(customer_name, '') AS customer_name, NULLIF(product_id, '') AS product_id,
NULLIF(product_name, '') AS product_name, NULLIF(status, '') AS status
