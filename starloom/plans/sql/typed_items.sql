-- Every raw item, typed. `raw` is its text, and `is_latest` marks the row that counts for its key.
SELECT
    order_id,
    order_item_id,
    product_id,
    CASE WHEN trim(shipping_limit_date, ' ') SIMILAR TO '\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}'
          AND trim(shipping_limit_date, ' ') NOT LIKE '0000%'
         THEN try_strptime(trim(shipping_limit_date, ' '), '%Y-%m-%d %H:%M:%S')
    END AS shipping_limit_date,
    CASE WHEN trim(price, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
         THEN try_cast(trim(price, ' ') AS DECIMAL(38, 9))
    END AS price,
    CASE WHEN trim(freight_value, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
         THEN try_cast(trim(freight_value, ' ') AS DECIMAL(38, 9))
    END AS freight_value,
    _ingested_at,
    raw,
    order_id IS NOT NULL AND order_item_id IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY order_id, order_item_id
        ORDER BY _ingested_at DESC, product_id DESC, raw.shipping_limit_date DESC,
                 raw.price DESC, raw.freight_value DESC
    ) AS is_latest
FROM raw_order_items AS raw
