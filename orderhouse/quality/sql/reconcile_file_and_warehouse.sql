WITH checked AS (
    SELECT e.order_date, CAST(e.quantity AS BIGINT) * e.unit_price AS sent_amount,
           CASE WHEN f.order_id IS NULL THEN 'missing'
                WHEN f.order_date = e.order_date AND f.status = e.status AND f.amount = sent_amount
                THEN 'matched' ELSE 'differing' END AS kind
    FROM order_export e LEFT JOIN fact_orders f ON f.order_id = e.order_id
)
SELECT ${order_month},
       count(*) FILTER (kind = 'matched') AS matched_rows,
       count(*) FILTER (kind = 'differing') AS differing_rows,
       count(*) FILTER (kind = 'missing') AS missing_rows,
       CAST(coalesce(sum(sent_amount) FILTER (kind = 'missing'), 0) AS BIGINT) AS missing_amount
FROM checked
GROUP BY ALL
