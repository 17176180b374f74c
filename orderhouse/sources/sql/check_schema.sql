WITH files AS (
    SELECT file_id, coalesce(any_value(fields) FILTER (record_no = 1), []) AS names,
           count(*) FILTER (record_no > 1) AS data_records,
           ['order_id', 'customer_id', 'customer_name', 'product_id', 'product_name',
            'quantity', 'unit_price', 'order_date', 'status'] AS required
    FROM (${split_records})
    GROUP BY file_id
)
SELECT file_id,
       array_to_string([r FOR r IN required IF r NOT IN names], ',') AS missing_columns,
       array_to_string([r FOR r IN required IF len([n FOR n IN names IF n = r]) > 1], ',')
           AS repeated_columns,
       array_to_string([n FOR n IN names IF n NOT IN required], ',') AS extra_columns,
       missing_columns = '' AND repeated_columns = '' AS passes,
       data_records
FROM files
