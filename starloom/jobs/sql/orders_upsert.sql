SELECT * EXCLUDE (raw, is_latest)
FROM typed_orders
WHERE is_latest AND order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
