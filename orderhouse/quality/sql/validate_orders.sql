WITH valid AS (${valid_feed_rows})
SELECT * FROM valid
WHERE delivery_date IN (
    SELECT delivery_date FROM valid GROUP BY delivery_date
    HAVING count(*) = count(DISTINCT order_id) AND NOT bool_or(${is_overlong_order})
)
