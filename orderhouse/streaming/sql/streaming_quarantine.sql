SELECT delivery_date, coalesce(error_column, 'valid') AS outcome, count(*) AS row_count
FROM order_feed LEFT JOIN (${rejected_rows}) USING (line_id)
GROUP BY ALL
