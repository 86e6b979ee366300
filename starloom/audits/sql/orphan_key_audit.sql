WITH ends (from_table, to_table, id) AS (
    SELECT 'raw_orders', 'raw_customers', customer_id FROM raw_orders
    UNION ALL SELECT 'raw_customers', 'raw_orders', customer_id FROM raw_customers
    UNION ALL SELECT 'raw_orders', 'raw_order_items', order_id FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'raw_orders', order_id FROM raw_order_items
    UNION ALL SELECT 'raw_orders', 'raw_order_payments', order_id FROM raw_orders
    UNION ALL SELECT 'raw_order_payments', 'raw_orders', order_id FROM raw_order_payments
    UNION ALL SELECT 'raw_order_items', 'raw_products', product_id FROM raw_order_items
    UNION ALL SELECT 'raw_products', 'raw_order_items', product_id FROM raw_products
),
checked AS (
    SELECT *, CASE WHEN NOT EXISTS (
               FROM ends WHERE from_table = e.to_table AND to_table = e.from_table AND id = e.id
           ) THEN id END AS orphan
    FROM ends AS e
)
SELECT from_table, to_table, count(*) AS row_count, count(*) - count(id) AS null_key_rows,
       count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_keys
FROM checked
GROUP BY ALL
