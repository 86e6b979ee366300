WITH weighed AS (
    SELECT order_id, order_item_id, product_id, paid,
           greatest(round(coalesce(price, 0) + coalesce(freight_value, 0), 2) * 100, 0) AS cents,
           if(sum(cents) OVER (PARTITION BY order_id) = 0, 1, cents)::HUGEINT AS weight
    FROM typed_items
    JOIN (
        SELECT order_id, (round(sum(payment_value), 2) * 100)::HUGEINT AS paid
        FROM typed_payments
        WHERE is_latest AND payment_value IS NOT NULL
        GROUP BY order_id
    ) USING (order_id)
    WHERE is_latest
),
running AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id) AS total,
           sum(weight) OVER (PARTITION BY order_id ORDER BY order_item_id) AS reached,
           sign(paid) * ((2 * abs(paid) * reached + total) // (2 * total)) AS share
    FROM weighed
)
SELECT order_id, order_item_id, product_id,
       (share - lag(share, 1, 0) OVER (PARTITION BY order_id ORDER BY order_item_id))
           ::DECIMAL(36, 0) * 0.01 AS allocated_value
FROM running
