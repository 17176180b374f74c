SELECT delivery_date, column_name, count(*) AS row_count,
       count(*) FILTER (coalesce(cell, '') = '') AS missing_count,
       count(*) FILTER (cell <> '' AND NOT readable) AS unreadable_count
FROM (${feed_cells})
GROUP BY ALL
