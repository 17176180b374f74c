WITH RECURSIVE owners AS (
    SELECT DISTINCT customer_id, min(customer_id) OVER (PARTITION BY order_id) AS first_owner
    FROM order_changes WHERE customer_id <> ''
),
links (a, b) AS (
    SELECT customer_id, first_owner FROM owners UNION SELECT first_owner, customer_id FROM owners
),
-- Every account passes the smallest id that it knows of to its neighbours, until none changes.
labels (customer_id, group_id) USING KEY (customer_id) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.group_id)
    FROM labels changed
    JOIN links ON a = changed.customer_id
    JOIN recurring.labels known ON known.customer_id = b
    WHERE changed.group_id < known.group_id
    GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
