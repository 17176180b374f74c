SELECT * EXCLUDE (identified_count) FROM (${monthly_sales_completed})
