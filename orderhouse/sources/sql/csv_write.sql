SELECT order_id, array_to_string([
    CASE WHEN regexp_matches(cell, '[,"\r\n]') THEN '"' || replace(cell, '"', '""') || '"'
         ELSE coalesce(cell, '') END
    FOR cell IN [order_id, customer_id, customer_name, product_id, product_name,
                 CAST(quantity AS VARCHAR), CAST(unit_price AS VARCHAR),
                 CAST(order_date AS VARCHAR), status]
], ',') AS record_text
FROM staged_orders
