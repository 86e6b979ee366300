WITH cells (table_name, column_name, text, failed) AS (
    SELECT 'raw_orders', 'order_purchase_timestamp',
           raw.order_purchase_timestamp, order_purchase_timestamp IS NULL
    FROM typed_orders
    UNION ALL
    SELECT 'raw_orders', 'order_delivered_customer_date',
           raw.order_delivered_customer_date, order_delivered_customer_date IS NULL
    FROM typed_orders
    UNION ALL
    SELECT 'raw_orders', 'order_estimated_delivery_date',
           raw.order_estimated_delivery_date, order_estimated_delivery_date IS NULL
    FROM typed_orders
    UNION ALL
    SELECT 'raw_order_items', unnest(['shipping_limit_date', 'price', 'freight_value']),
           unnest([raw.shipping_limit_date, raw.price, raw.freight_value]),
           unnest([shipping_limit_date IS NULL, price IS NULL, freight_value IS NULL])
    FROM typed_items
    UNION ALL
    SELECT 'raw_order_payments',
           unnest(['payment_sequential', 'payment_installments', 'payment_value']),
           unnest([raw.payment_sequential, raw.payment_installments, raw.payment_value]),
           unnest([payment_sequential IS NULL, payment_installments IS NULL, payment_value IS NULL])
    FROM typed_payments
    UNION ALL
    SELECT 'raw_products',
           unnest(['product_weight_g', 'product_length_cm',
                   'product_height_cm', 'product_width_cm']),
           unnest([raw.product_weight_g, raw.product_length_cm,
                   raw.product_height_cm, raw.product_width_cm]),
           unnest([product_weight_g IS NULL, product_length_cm IS NULL,
                   product_height_cm IS NULL, product_width_cm IS NULL])
    FROM typed_products
)
SELECT table_name, column_name, count(*) - count(text) AS missing_count,
       count(text) FILTER (failed) AS unparseable_count,
       count(*) FILTER (NOT failed) AS parsed_count,
       first(text ORDER BY uses DESC, text) FILTER (failed AND text IS NOT NULL) AS top_bad_text
FROM (SELECT *, count(*) OVER (PARTITION BY column_name, text) AS uses FROM cells)
GROUP BY ALL
