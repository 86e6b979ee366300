-- The later catalogue export, typed. `is_latest` marks the row that counts for each product.
SELECT
    product_id,
    coalesce(product_category_name, 'unknown') AS product_category_name,
    CASE WHEN trim(product_weight_g, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
         THEN try_cast(trim(product_weight_g, ' ') AS DECIMAL(38, 9))
    END AS product_weight_g,
    CASE WHEN trim(product_length_cm, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
         THEN try_cast(trim(product_length_cm, ' ') AS DECIMAL(38, 9))
    END AS product_length_cm,
    CASE WHEN trim(product_height_cm, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
         THEN try_cast(trim(product_height_cm, ' ') AS DECIMAL(38, 9))
    END AS product_height_cm,
    CASE WHEN trim(product_width_cm, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
         THEN try_cast(trim(product_width_cm, ' ') AS DECIMAL(38, 9))
    END AS product_width_cm,
    1 = row_number() OVER (
        PARTITION BY product_id
        ORDER BY _ingested_at DESC, raw.product_category_name DESC, raw.product_weight_g DESC,
                 raw.product_length_cm DESC, raw.product_height_cm DESC, raw.product_width_cm DESC
    ) AS is_latest
FROM raw_products_next AS raw
