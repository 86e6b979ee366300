-- Each counting change with its verdict, and the keys of the current versions that it differs from.
WITH compared AS (
    SELECT c, d.customer_key, d.valid_from > c.change_date AS is_later,
           list_bool_or([d.customer_city <> c.customer_city,
                         d.customer_state <> c.customer_state,
                         d.customer_zip_code_prefix <> c.customer_zip_code_prefix]) AS differs,
           [d.customer_city, d.customer_state, d.customer_zip_code_prefix] IS NOT DISTINCT FROM
           [c.customer_city, c.customer_state, c.customer_zip_code_prefix] AS is_same
    FROM latest_changes AS c
    LEFT JOIN dim_customers AS d ON d.customer_unique_id = c.customer_unique_id AND d.is_current
),
judged AS (
    SELECT c, list(customer_key) FILTER (differs) AS differing,
           CASE WHEN count(customer_key) = 0 THEN 'new'
                WHEN bool_or(differs AND is_later) THEN 'back_dated'
                WHEN bool_or(differs) THEN 'changed'
                WHEN bool_or(is_same) THEN 'unchanged'
                ELSE 'null_only'
           END AS verdict
    FROM compared
    GROUP BY c
)
SELECT c.*, verdict, differing FROM judged
