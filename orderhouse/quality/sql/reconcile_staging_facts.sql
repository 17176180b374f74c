WITH pairs AS (
    SELECT order_id,
           CASE WHEN f.order_id IS NULL THEN 'staging_only'
                WHEN s.order_id IS NULL THEN 'fact_only' ELSE 'different' END AS kind,
           CASE WHEN kind = 'different' THEN concat_ws(',',
               CASE WHEN s.customer_id IS DISTINCT FROM f.customer_id THEN 'customer_id' END,
               CASE WHEN s.product_id IS DISTINCT FROM f.product_id THEN 'product_id' END,
               CASE WHEN s.order_date IS DISTINCT FROM f.order_date THEN 'order_date' END,
               CASE WHEN s.quantity IS DISTINCT FROM f.quantity THEN 'quantity' END,
               CASE WHEN s.unit_price IS DISTINCT FROM f.unit_price THEN 'unit_price' END,
               CASE WHEN s.amount IS DISTINCT FROM f.amount THEN 'amount' END,
               CASE WHEN s.status IS DISTINCT FROM f.status THEN 'status' END
           ) END AS differing_columns,
           s.amount AS staging_amount, f.amount AS fact_amount
    FROM (SELECT *, CAST(quantity AS BIGINT) * unit_price AS amount FROM staged_orders) s
    FULL JOIN fact_orders f USING (order_id)
)
SELECT * FROM pairs WHERE differing_columns IS DISTINCT FROM ''
