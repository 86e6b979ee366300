SELECT order_id, order_status, customer_unique_id, customer_state,
       order_purchase_timestamp::DATE AS purchase_date,
       order_delivered_customer_date::DATE AS delivered_date,
       order_estimated_delivery_date::DATE AS estimated_date,
       coalesce(i.n, 0) AS item_count, goods AS goods_value, freight AS freight_value,
       coalesce(p.n, 0) AS payment_count, paid AS paid_value
FROM typed_orders AS o
LEFT JOIN latest_customers USING (customer_id)
LEFT JOIN (
    SELECT order_id, count(*) AS n, sum(price) AS goods, sum(freight_value) AS freight
    FROM typed_items
    WHERE is_latest
    GROUP BY order_id
) AS i USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS n, sum(payment_value) AS paid
    FROM typed_payments
    WHERE is_latest
    GROUP BY order_id
) AS p USING (order_id)
WHERE o.is_latest
