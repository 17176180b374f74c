SELECT timezone('UTC', date_trunc('hour', timezone('UTC', updated_at))) AS hour_start,
       count(*) AS change_count,
       count(*) FILTER (status = 'completed') AS completed_count,
       count(*) FILTER (status = 'cancelled') AS cancelled_count
FROM (SELECT DISTINCT * FROM order_changes)
GROUP BY ALL
