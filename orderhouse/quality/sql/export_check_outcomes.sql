-- One row per export row and column check.
SELECT order_id,
       unnest(['order_id', 'customer_id', 'customer_name', 'product_id', 'product_name',
               'quantity', 'unit_price', 'order_date', 'status']) AS column_name,
       'not_null' AS check_name,
       CAST(NULL AS VARCHAR) AS failure_case,
       unnest([order_id IS NULL, customer_id IS NULL, customer_name IS NULL, product_id IS NULL,
               product_name IS NULL, quantity IS NULL, unit_price IS NULL, order_date IS NULL,
               status IS NULL]) AS failed
FROM order_export
UNION ALL
SELECT order_id,
       unnest(['quantity', 'unit_price', 'product_id', 'status']),
       unnest(['positive', 'positive', 'allowed', 'allowed']),
       unnest([CAST(quantity AS VARCHAR), CAST(unit_price AS VARCHAR), product_id, status]),
       unnest([quantity <= 0, unit_price <= 0,
               product_id NOT IN ('P001', 'P002', 'P003', 'P004', 'P005'),
               status NOT IN ('completed', 'pending', 'cancelled')])
FROM order_export
