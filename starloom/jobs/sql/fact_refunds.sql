SELECT order_id, order_status, customer_unique_id, purchase_date, paid_value AS refund_value,
       EXISTS (FROM clean_orders WHERE order_id = o.order_id) AS was_delivered
FROM fact_orders AS o
WHERE order_status IN ('canceled', 'unavailable') AND payment_count > 0
