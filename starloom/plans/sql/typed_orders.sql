-- Every raw order, typed. `raw` is its text, and `is_latest` marks the row that counts for its key.
SELECT
    order_id,
    customer_id,
    order_status,
    CASE WHEN trim(order_purchase_timestamp, ' ') SIMILAR TO '\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}'
          AND trim(order_purchase_timestamp, ' ') NOT LIKE '0000%'
         THEN try_strptime(trim(order_purchase_timestamp, ' '), '%Y-%m-%d %H:%M:%S')
    END AS order_purchase_timestamp,
    CASE WHEN trim(order_delivered_customer_date, ' ') SIMILAR TO '\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}'
          AND trim(order_delivered_customer_date, ' ') NOT LIKE '0000%'
         THEN try_strptime(trim(order_delivered_customer_date, ' '), '%Y-%m-%d %H:%M:%S')
    END AS order_delivered_customer_date,
    CASE WHEN trim(order_estimated_delivery_date, ' ') SIMILAR TO '\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}'
          AND trim(order_estimated_delivery_date, ' ') NOT LIKE '0000%'
         THEN try_strptime(trim(order_estimated_delivery_date, ' '), '%Y-%m-%d %H:%M:%S')
    END AS order_estimated_delivery_date,
    _ingested_at,
    raw,
    order_id IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY _ingested_at DESC, customer_id DESC, order_status DESC,
                 raw.order_purchase_timestamp DESC, raw.order_delivered_customer_date DESC,
                 raw.order_estimated_delivery_date DESC
    ) AS is_latest
FROM raw_orders AS raw
