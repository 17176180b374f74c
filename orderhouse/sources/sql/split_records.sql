-- Every record with its unquoted fields, which are null if it is blank or badly quoted.
SELECT file_id, record_no, record_text,
       CASE WHEN text <> '' AND regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
           CASE WHEN starts_with(field, '"') THEN replace(field[2:-3], '""', '"')
                ELSE field[:-2] END
           FOR field IN regexp_extract_all(text || ',', '("([^"]|"")*"|[^",]*),')
       ] END AS fields
FROM (
    SELECT *, CASE WHEN record_no = 1 AND starts_with(record_text, chr(65279))
                   THEN record_text[2:] ELSE record_text END AS text
    FROM csv_records
)
