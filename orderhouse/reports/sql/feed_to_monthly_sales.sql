SELECT ${order_month}, ${summed_order_amount}, count(*) AS order_count
FROM (${one_row_per_key})
GROUP BY ALL
ORDER BY year, month
