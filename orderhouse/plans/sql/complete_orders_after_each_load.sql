-- The null-free rows of staging as it stood after each run that loaded an increment.
WITH loads AS (SELECT * FROM (${load_runs}) WHERE outcome = 'loaded'),
written AS (
    SELECT 0 AS written_by, * FROM staged_orders
    UNION ALL
    SELECT run_no, v.* EXCLUDE (line_id, delivery_date)
    FROM (${valid_feed_rows}) v JOIN loads l ON l.delivery_date = v.delivery_date
    WHERE order_date > since
),
staging AS (
    SELECT run_no, written.* FROM written JOIN loads ON written_by <= run_no
    QUALIFY row_number() OVER (PARTITION BY run_no, order_id ORDER BY written_by DESC) = 1
)
SELECT * FROM staging WHERE COLUMNS(*) IS NOT NULL
