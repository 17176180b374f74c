WITH deliveries AS (
    SELECT delivery_date, lag(delivery_date) OVER (ORDER BY delivery_date) AS previous_date
    FROM order_feed GROUP BY delivery_date
)
SELECT delivery_date, count(order_date) AS dated_rows,
       count(*) FILTER (order_date > delivery_date) AS future_rows,
       count(*) FILTER (order_date <= previous_date) AS back_dated_rows,
       CAST(quantile_disc(delivery_date - order_date, 0.5) AS INTEGER) AS median_lag_days,
       CAST(max(delivery_date - order_date) AS INTEGER) AS max_lag_days
FROM (${typed_feed_rows}) JOIN deliveries USING (delivery_date)
GROUP BY delivery_date
