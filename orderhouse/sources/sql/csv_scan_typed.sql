SELECT * FROM (${export_as_read}) WHERE order_date > DATE '2023-01-01'
