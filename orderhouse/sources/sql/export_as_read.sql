-- The export after a trip through CSV, which cannot tell empty text from null.
SELECT * REPLACE (${empty_text_as_null}) FROM order_export
