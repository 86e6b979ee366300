WITH keyed AS (
    SELECT 'raw_orders' AS table_name, [order_id] AS parts, [UNPACK(COLUMNS('^[^_]'))] AS content
    FROM raw_orders
    UNION ALL
    SELECT 'raw_customers', [customer_id], [UNPACK(COLUMNS('^[^_]'))] FROM raw_customers
    UNION ALL
    SELECT 'raw_products', [product_id], [UNPACK(COLUMNS('^[^_]'))] FROM raw_products
    UNION ALL
    SELECT 'raw_order_items', [order_id, order_item_id], [UNPACK(COLUMNS('^[^_]'))]
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_payments', [order_id, payment_sequential], [UNPACK(COLUMNS('^[^_]'))]
    FROM raw_order_payments
)
SELECT table_name, parts[1] AS key_1, parts[2] AS key_2,
       count(*) AS row_count, count(DISTINCT content) AS variants
FROM keyed
WHERE list_count(parts) = len(parts)
GROUP BY ALL
HAVING row_count > 1
