SELECT * EXCLUDE (_ingested_at, _source_file) FROM raw_customers
