WITH merged AS (${upsert_fact_orders}),
sides AS (
    SELECT 'before' AS side, f.order_date, f.amount,
           date_trunc('month', f.order_date) <> date_trunc('month', m.order_date) AS moved
    FROM fact_orders f JOIN merged m USING (order_id)
    UNION ALL
    SELECT 'after', order_date, amount, false FROM merged
)
SELECT ${order_month},
       CAST(coalesce(sum(amount) FILTER (side = 'before'), 0) AS BIGINT) AS amount_before,
       count(*) FILTER (side = 'before') AS orders_before,
       CAST(coalesce(sum(amount) FILTER (side = 'after'), 0) AS BIGINT) AS amount_after,
       count(*) FILTER (side = 'after') AS orders_after,
       count(*) FILTER (moved) AS moved_out
FROM sides
GROUP BY ALL
