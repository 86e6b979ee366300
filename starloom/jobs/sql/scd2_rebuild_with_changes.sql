WITH observed AS (
    SELECT *, order_purchase_date AS change_date, false AS reported FROM purchases
    UNION ALL BY NAME
    SELECT *, true AS reported FROM stg_customer_changes
),
winners AS (
    SELECT *, [customer_city, customer_state, customer_zip_code_prefix] AS address
    FROM observed
    WHERE customer_unique_id IS NOT NULL AND change_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_unique_id, change_date
        ORDER BY reported DESC, order_purchase_timestamp DESC, order_id DESC,
                 customer_city DESC, customer_state DESC, customer_zip_code_prefix DESC
    )
),
starts AS (
    SELECT *
    FROM winners
    QUALIFY address IS DISTINCT
       FROM lag(address) OVER (PARTITION BY customer_unique_id ORDER BY change_date)
)
SELECT row_number() OVER (ORDER BY customer_unique_id, change_date) AS customer_key,
       customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       change_date AS valid_from,
       lead(change_date) OVER (PARTITION BY customer_unique_id ORDER BY change_date) AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
