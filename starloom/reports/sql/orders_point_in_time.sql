SELECT order_id, order_status, c.customer_unique_id,
       order_purchase_timestamp::DATE AS order_purchase_date,
       valid_from, valid_to, d.customer_city, d.customer_state,
       CASE WHEN c.customer_unique_id IS NULL THEN 'no_person'
            WHEN order_purchase_date IS NULL THEN 'no_date'
            WHEN customer_key IS NULL THEN 'no_version'
            ELSE 'matched'
       END AS outcome
FROM typed_orders
LEFT JOIN latest_customers AS c USING (customer_id)
LEFT JOIN dim_customers AS d
  ON d.customer_unique_id = c.customer_unique_id
 AND order_purchase_timestamp::DATE >= valid_from
 AND order_purchase_timestamp::DATE < coalesce(valid_to, DATE 'infinity')
WHERE is_latest
