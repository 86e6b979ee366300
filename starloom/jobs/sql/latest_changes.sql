-- Each person's one change that counts in a batch.
SELECT *
FROM stg_customer_changes
WHERE customer_unique_id IS NOT NULL AND change_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_unique_id
    ORDER BY change_date DESC, customer_city DESC, customer_state DESC,
             customer_zip_code_prefix DESC
)
