WITH named AS (
    SELECT customer_id, customer_name FROM (${complete_orders_after_each_load})
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY run_no DESC, order_date DESC, order_id DESC) = 1
)
SELECT * FROM named
UNION ALL
SELECT * FROM dim_customer ANTI JOIN named USING (customer_id)
