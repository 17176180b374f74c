WITH records AS (${split_records})
SELECT r.file_id, r.record_no,
       CASE WHEN h.fields IS NULL THEN 'no_header'
            WHEN coalesce(r.record_text, '') = '' THEN 'blank'
            WHEN r.fields IS NULL THEN 'bad_quoting'
            WHEN len(r.fields) < len(h.fields) THEN 'too_few_fields'
            WHEN len(r.fields) > len(h.fields) THEN 'too_many_fields' END AS problem,
       CAST(len(h.fields) AS INTEGER) AS header_fields,
       CASE WHEN problem LIKE 'too%' THEN CAST(len(r.fields) AS INTEGER) END AS found_fields
FROM records r LEFT JOIN records h ON h.file_id = r.file_id AND h.record_no = 1
WHERE r.record_no > 1 AND problem IS NOT NULL
