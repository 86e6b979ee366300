SELECT p.* EXCLUDE (_ingested_at, raw, is_latest)
FROM typed_payments AS p
SEMI JOIN clean_orders USING (order_id)
