SELECT ${order_month}, ${summed_order_amount},
       count(*) AS order_count, count(order_id) AS identified_count
FROM (${export_as_read})
WHERE status = 'completed'
GROUP BY ALL
ORDER BY year NULLS FIRST, month
