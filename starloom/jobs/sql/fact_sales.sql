WITH lines AS (
    SELECT *
    FROM paid_purchases
    JOIN clean_order_items USING (order_id)
    JOIN dim_products USING (product_id)
),
per_product AS (
    SELECT order_id, product_id, count(*) AS units, sum(price) AS subtotal FROM lines GROUP BY ALL
),
per_order AS (
    SELECT order_id, sum(price) AS goods, sum(freight_value) AS freight FROM lines GROUP BY ALL
)
SELECT order_id || '-' || order_item_id AS fact_id, order_id, order_item_id, customer_key,
       product_id, order_status, order_purchase_date, order_delivered_date,
       total_payment_installments, freight_value, price AS product_unit_price,
       units AS order_product_qty, subtotal AS order_product_total_sale,
       goods AS order_products_total_sale, freight AS order_freight_value,
       goods + freight AS order_total_sale, customer_unique_id, valid_from
FROM lines
JOIN per_product USING (order_id, product_id)
JOIN per_order USING (order_id)
