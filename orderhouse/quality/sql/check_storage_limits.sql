WITH checked AS (
    SELECT line_id, column_name, CASE
        WHEN length(cell) > MAP {'order_id': 20, 'customer_id': 10, 'customer_name': 100,
                                 'product_id': 10, 'product_name': 100, 'status': 20}[column_name]
        THEN 'too_long'
        WHEN column_name IN ('quantity', 'unit_price') AND NOT readable
         AND regexp_full_match(cell, ' *[+-]?[0-9]+(\.0)? *')
        THEN 'out_of_range' END AS problem,
        CAST(length(cell) AS INTEGER) AS value_length
    FROM (${feed_cells})
)
SELECT * FROM checked WHERE problem IS NOT NULL
