SELECT order_date, count(*) AS row_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       ${summed_order_amount}
FROM order_export
WHERE order_date > DATE '2023-01-01'
GROUP BY order_date
