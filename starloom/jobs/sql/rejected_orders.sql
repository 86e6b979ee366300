SELECT order_id, order_status, raw.order_delivered_customer_date, raw._source_file,
       CASE WHEN order_status IS NULL THEN 'status_missing'
            WHEN order_status <> 'delivered' AND lower(trim(order_status, ' ')) = 'delivered'
                 THEN 'status_spelling'
            WHEN order_status <> 'delivered' THEN 'not_delivered'
            WHEN raw.order_delivered_customer_date IS NULL THEN 'delivery_missing'
            ELSE 'delivery_unparseable'
       END AS reason
FROM typed_orders AS o
WHERE order_status IS DISTINCT FROM 'delivered' OR o.order_delivered_customer_date IS NULL
