WITH used AS (${complete_staged_orders}),
days AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (PARTITION BY product_id, order_date ORDER BY order_id DESC) = 1
),
starts AS (
    SELECT * FROM days
    QUALIFY (product_name, unit_price) IS DISTINCT FROM
            lag((product_name, unit_price)) OVER (PARTITION BY product_id ORDER BY order_date)
),
versions AS (
    SELECT product_id, order_date AS valid_from,
           lead(order_date) OVER (PARTITION BY product_id ORDER BY order_date) AS valid_to,
           product_name, unit_price
    FROM starts
)
SELECT v.*, count(*) AS order_count,
       CAST(sum(CAST(u.quantity AS BIGINT) * u.unit_price) AS BIGINT) AS total_amount
FROM versions v JOIN used u
  ON u.product_id = v.product_id AND u.order_date >= valid_from
 AND u.order_date < coalesce(valid_to, DATE 'infinity')
GROUP BY ALL
