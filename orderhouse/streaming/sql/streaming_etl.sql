SELECT ${fact_columns} FROM (${validate_orders})
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_date DESC) = 1
