WITH updates AS (
    SELECT 'orders_etl' AS job_name, max(order_date) AS last_loaded_at
    FROM (${valid_feed_rows})
    HAVING max(order_date) > coalesce((${stored_watermark}), DATE '-infinity')
    UNION ALL
    SELECT unnest(['ledger_export', 'orders_backfill']), DATE '2023-01-01'
)
SELECT * FROM updates
UNION ALL
SELECT * FROM job_watermarks ANTI JOIN updates USING (job_name)
