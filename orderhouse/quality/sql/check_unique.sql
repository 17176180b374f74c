SELECT delivery_date, order_id, count(*) AS row_count,
       count(DISTINCT (customer_id, customer_name, product_id, product_name,
                       quantity, unit_price, order_date, status)) AS version_count,
       min(line_id) AS first_line_id
FROM (${valid_feed_rows})
GROUP BY delivery_date, order_id
HAVING count(*) > 1
