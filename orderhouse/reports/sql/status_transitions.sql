WITH stays AS (
    SELECT * FROM (SELECT DISTINCT * FROM order_changes WHERE status IS NOT NULL)
    QUALIFY status IS DISTINCT FROM
            lag(status) OVER (PARTITION BY order_id ORDER BY updated_at, change_id)
),
moves AS (
    SELECT order_id, lag(status) OVER in_order AS from_status, status AS to_status,
           epoch_us(updated_at) - lag(epoch_us(updated_at)) OVER in_order AS micros
    FROM stays
    WINDOW in_order AS (PARTITION BY order_id ORDER BY updated_at, change_id)
)
SELECT from_status, to_status, count(*) AS transition_count,
       count(DISTINCT order_id) AS order_count, avg(micros) / 1e6 AS mean_seconds
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
