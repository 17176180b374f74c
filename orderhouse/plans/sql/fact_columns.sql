-- Select list that turns a typed order row into a fact.
order_id, customer_id, product_id, order_date, quantity, unit_price,
CAST(quantity AS BIGINT) * unit_price AS amount, status
