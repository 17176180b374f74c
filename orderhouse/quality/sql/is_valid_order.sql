-- Condition that a typed order row passes every row rule.
order_id <> '' AND customer_id <> '' AND customer_name <> '' AND product_name <> ''
AND product_id IN ('P001', 'P002', 'P003', 'P004', 'P005')
AND status IN ('completed', 'pending', 'cancelled')
AND quantity > 0 AND unit_price > 0 AND order_date IS NOT NULL
