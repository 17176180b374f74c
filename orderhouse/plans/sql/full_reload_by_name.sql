WITH records AS (${split_records}),
cells AS (
    SELECT r.fields[list_position(h.fields, 'order_id')] AS order_id,
           r.fields[list_position(h.fields, 'customer_id')] AS customer_id,
           r.fields[list_position(h.fields, 'customer_name')] AS customer_name,
           r.fields[list_position(h.fields, 'product_id')] AS product_id,
           r.fields[list_position(h.fields, 'product_name')] AS product_name,
           r.fields[list_position(h.fields, 'quantity')] AS quantity,
           r.fields[list_position(h.fields, 'unit_price')] AS unit_price,
           r.fields[list_position(h.fields, 'order_date')] AS order_date,
           r.fields[list_position(h.fields, 'status')] AS status
    FROM records r JOIN records h USING (file_id)
    WHERE h.record_no = 1 AND r.record_no > 1 AND len(r.fields) = len(h.fields)
      AND list_contains(h.fields, 'order_date')
)
SELECT * REPLACE (${typed_cells}, ${empty_text_as_null}) FROM cells
