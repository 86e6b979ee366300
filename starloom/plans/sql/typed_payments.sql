-- Every raw payment, typed. `raw` is its text, and `is_latest` marks the row that counts for its key.
SELECT
    order_id,
    CASE WHEN trim(payment_sequential, ' ') SIMILAR TO '[+-]?\d+'
         THEN try_cast(trim(payment_sequential, ' ') AS BIGINT)
    END AS payment_sequential,
    payment_type,
    CASE WHEN trim(payment_installments, ' ') SIMILAR TO '[+-]?\d+'
         THEN try_cast(trim(payment_installments, ' ') AS BIGINT)
    END AS payment_installments,
    CASE WHEN trim(payment_value, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
         THEN try_cast(trim(payment_value, ' ') AS DECIMAL(38, 9))
    END AS payment_value,
    _ingested_at,
    raw,
    order_id IS NOT NULL AND raw.payment_sequential IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY order_id, raw.payment_sequential
        ORDER BY _ingested_at DESC, payment_type DESC, raw.payment_installments DESC,
                 raw.payment_value DESC
    ) AS is_latest
FROM raw_order_payments AS raw
