SELECT max(last_loaded_at) FROM job_watermarks WHERE job_name = 'orders_etl'
