SELECT p.order_id, payment_sequential, payment_value, p._ingested_at AS payment_loaded_at,
       order_status, o._ingested_at AS order_loaded_at, o.order_id IS NOT NULL AS is_matched
FROM typed_payments AS p
LEFT JOIN raw_orders AS o
  ON o.order_id = p.order_id
 AND o._ingested_at BETWEEN p._ingested_at - INTERVAL 30 DAYS AND p._ingested_at + INTERVAL 30 DAYS
