SELECT status, count(*) AS order_count, ${summed_order_amount}
FROM (${export_as_read})
GROUP BY ALL
ORDER BY order_count DESC, status NULLS FIRST
