WITH dated AS (SELECT *, CAST(timezone('UTC', updated_at) AS DATE) AS day FROM order_changes),
months AS (
    SELECT DISTINCT last_day(day) AS month_end
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM dated)
),
states AS (
    SELECT * FROM months JOIN dated ON day <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, order_id ORDER BY updated_at DESC, change_id DESC) = 1
)
SELECT month_end, status, count(*) AS order_count, ${summed_order_amount}
FROM states
GROUP BY ALL
