-- Select list that types the three non-text cells of a raw order row.
CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+(\.0)? *')
     THEN TRY_CAST(regexp_extract(quantity, '-?[0-9]+') AS INTEGER) END AS quantity,
CASE WHEN regexp_full_match(unit_price, ' *[+-]?[0-9]+(\.0)? *')
     THEN TRY_CAST(regexp_extract(unit_price, '-?[0-9]+') AS INTEGER) END AS unit_price,
CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date >= '0001'
     THEN TRY_CAST(order_date AS DATE) END AS order_date
