WITH likeliest AS (
    SELECT customer_zip_code_prefix, customer_city AS imputed_city, count(*) AS votes,
           count(*) / sum(count(*)) OVER zip AS confidence
    FROM raw_customers
    WHERE customer_city IS NOT NULL
    GROUP BY customer_zip_code_prefix, customer_city
    WINDOW zip AS (PARTITION BY customer_zip_code_prefix)
    QUALIFY row_number() OVER (zip ORDER BY count(*) DESC, customer_city) = 1
)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, imputed_city,
       coalesce(votes, 0) AS supporting_rows, confidence
FROM raw_customers
LEFT JOIN likeliest USING (customer_zip_code_prefix)
WHERE customer_city IS NULL
