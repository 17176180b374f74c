SELECT ${order_month}, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
       ${summed_order_amount}
FROM (${export_as_read})
GROUP BY ALL
