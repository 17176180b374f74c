SELECT product_name, ${summed_order_amount}, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM (${export_as_read})
WHERE status = 'completed'
GROUP BY ALL
ORDER BY total_amount DESC NULLS LAST, product_name NULLS FIRST
