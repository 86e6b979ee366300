WITH versioned AS (
    SELECT order_id
    FROM purchases
    JOIN dim_customers USING (customer_unique_id)
    WHERE valid_from <= order_purchase_date AND coalesce(order_purchase_date < valid_to, true)
),
judged AS (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM raw_orders WHERE order_id = i.order_id) THEN 'no_order'
        WHEN NOT EXISTS (FROM clean_orders WHERE order_id = i.order_id) THEN 'order_filtered'
        WHEN NOT EXISTS (FROM purchases WHERE order_id = i.order_id) THEN 'no_customer'
        WHEN NOT EXISTS (FROM versioned WHERE order_id = i.order_id) THEN 'no_version'
        WHEN NOT EXISTS (FROM dim_products WHERE product_id = i.product_id) THEN 'no_product'
        WHEN NOT EXISTS (FROM clean_order_payments WHERE order_id = i.order_id) THEN 'no_payment'
        ELSE 'kept'
    END AS outcome
    FROM clean_order_items AS i
)
SELECT outcome, count(*) AS item_rows, count(DISTINCT order_id) AS order_count,
       sum(price) AS goods_value
FROM judged
GROUP BY outcome
