SELECT DISTINCT order_id, product_id
FROM clean_order_items
WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM clean_orders)
