SELECT *, 'kept' AS action FROM dim_date
UNION ALL
SELECT DISTINCT order_date, CAST(year(order_date) AS INTEGER), CAST(quarter(order_date) AS INTEGER),
       CAST(month(order_date) AS INTEGER), CAST(day(order_date) AS INTEGER), 'inserted'
FROM (${complete_staged_orders}) ANTI JOIN dim_date ON date_id = order_date
