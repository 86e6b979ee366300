SELECT order_id, order_status, goods_value + freight_value AS billed_value, paid_value,
       paid_value - billed_value AS difference,
       CASE WHEN item_count = 0 THEN 'no_items'
            WHEN payment_count = 0 THEN 'no_payment'
            WHEN difference IS NULL THEN 'unknown_amount'
            WHEN difference > 0.01 THEN 'overpaid'
            WHEN difference < -0.01 THEN 'underpaid'
       END AS finding
FROM fact_orders
WHERE finding IS NOT NULL
