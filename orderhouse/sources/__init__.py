"""Sources and sinks for order data: CSV files, Parquet tables and relational databases."""
