-- Condition that a valid order row does not fit the staging table.
(length(order_id) > 20 OR length(customer_id) > 10
 OR length(customer_name) > 100 OR length(product_name) > 100)
