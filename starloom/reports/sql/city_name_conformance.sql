WITH spellings AS (
    SELECT customer_state, customer_city,
           trim(regexp_replace(lower(strip_accents(customer_city)), '[ \t\r\n]+', ' ', 'g'), ' ')
               AS match_key,
           count(*) AS record_count
    FROM raw_customers
    WHERE customer_state IS NOT NULL AND customer_city IS NOT NULL
    GROUP BY customer_state, customer_city
),
counted AS (
    SELECT *, sum(record_count) OVER (PARTITION BY upper(customer_state), customer_city) AS uses
    FROM spellings
)
SELECT customer_state, customer_city, match_key,
       first_value(customer_city) OVER (
           PARTITION BY upper(customer_state), match_key ORDER BY uses DESC, customer_city
       ) AS standard_city,
       record_count
FROM counted
