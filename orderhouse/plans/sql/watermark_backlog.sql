SELECT job_name, last_loaded_at, count(order_date) AS backlog_rows,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM job_watermarks FULL JOIN (SELECT 'orders_backfill' AS job_name) USING (job_name)
LEFT JOIN (${typed_feed_rows}) ON order_date > coalesce(last_loaded_at, DATE '-infinity')
GROUP BY ALL
