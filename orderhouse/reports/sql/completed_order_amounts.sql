SELECT *, ${order_month}, CAST(quantity AS BIGINT) * unit_price AS amount
FROM order_export
WHERE status = 'completed'
