CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month
