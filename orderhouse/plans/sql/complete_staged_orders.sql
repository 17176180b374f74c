SELECT * FROM staged_orders WHERE COLUMNS(*) IS NOT NULL
