WITH merged AS (
    SELECT ${fact_columns} FROM (${complete_orders_after_each_load})
    QUALIFY run_no = max(run_no) OVER ()
)
SELECT * FROM merged
UNION ALL
SELECT * FROM fact_orders ANTI JOIN merged USING (order_id)
