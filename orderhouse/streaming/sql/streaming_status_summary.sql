SELECT status, count(*) AS order_count,
       CAST(coalesce(sum(CAST(quantity AS BIGINT) * unit_price), 0) AS BIGINT) AS total_amount
FROM (${latest_order_changes})
GROUP BY status
