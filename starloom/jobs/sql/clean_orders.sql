SELECT * EXCLUDE (_ingested_at, raw, is_latest)
FROM typed_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
