SELECT * EXCLUDE (_ingested_at, raw, is_latest) FROM typed_items
