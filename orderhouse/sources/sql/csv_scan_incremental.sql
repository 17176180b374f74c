SELECT * EXCLUDE (delivery_date) REPLACE (${empty_text_as_null})
FROM (${typed_feed_rows})
WHERE (${stored_watermark}) IS NULL OR order_date > (${stored_watermark})
