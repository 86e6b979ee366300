SELECT * EXCLUDE (_ingested_at, raw, is_latest),
       count(*) OVER (PARTITION BY order_id, order_item_id) AS copies
FROM typed_items
QUALIFY is_latest
