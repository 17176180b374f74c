-- One row per run of the recurring load, with the watermark before it (since) and after it.
-- An increment is refused exactly when the watermark lies before its delivery's last spoilt date.
WITH RECURSIVE ranked AS (
    SELECT *, row_number() OVER (PARTITION BY delivery_date, order_id ORDER BY order_date DESC) AS n
    FROM (${valid_feed_rows})
),
deliveries AS (
    SELECT row_number() OVER (ORDER BY delivery_date) AS run_no, delivery_date,
           coalesce(max(order_date), DATE '-infinity') AS latest,
           coalesce(max(order_date) FILTER (n > 1 OR ${is_overlong_order}), DATE '-infinity')
               AS spoilt
    FROM (SELECT DISTINCT delivery_date FROM order_feed) LEFT JOIN ranked USING (delivery_date)
    GROUP BY delivery_date
),
runs (run_no, delivery_date, since, outcome, watermark) AS (
    SELECT CAST(0 AS BIGINT), CAST(NULL AS DATE), CAST(NULL AS DATE), CAST(NULL AS VARCHAR),
           coalesce((${stored_watermark}), DATE '-infinity')
    UNION ALL
    SELECT d.run_no, d.delivery_date, watermark,
           CASE WHEN spoilt > watermark THEN 'refused'
                WHEN latest > watermark THEN 'loaded' ELSE 'empty' END,
           CASE WHEN spoilt > watermark THEN watermark ELSE greatest(latest, watermark) END
    FROM runs JOIN deliveries d ON d.run_no = runs.run_no + 1
)
SELECT * FROM runs WHERE run_no > 0
