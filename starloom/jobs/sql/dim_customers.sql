WITH numbered AS (
    SELECT customer_unique_id AS person, order_purchase_timestamp AS seen,
           customer_city AS city, customer_state AS state, customer_zip_code_prefix AS zip,
           row_number() OVER (
               PARTITION BY person
               ORDER BY seen NULLS FIRST, order_id NULLS FIRST,
                        city NULLS FIRST, state NULLS FIRST, zip NULLS FIRST
           ) AS n
    FROM purchases
),
run_starts AS (
    SELECT this.person, this.n
    FROM numbered AS this
    LEFT JOIN numbered AS earlier
      ON earlier.person IS NOT DISTINCT FROM this.person AND earlier.n = this.n - 1
    WHERE earlier.city IS NULL OR earlier.city <> this.city
),
stays AS (
    SELECT o.person, r.n AS run, city, state, zip, min(seen) AS first_seen
    FROM numbered AS o
    ASOF JOIN run_starts AS r ON o.person IS NOT DISTINCT FROM r.person AND o.n >= r.n
    GROUP BY ALL
),
keyed AS (
    SELECT *, row_number() OVER (
               ORDER BY person NULLS FIRST, run, first_seen NULLS FIRST,
                        city NULLS FIRST, state NULLS FIRST, zip NULLS FIRST
           ) AS customer_key
    FROM stays
)
SELECT v.customer_key, v.person AS customer_unique_id, v.zip AS customer_zip_code_prefix,
       v.city AS customer_city, v.state AS customer_state, v.first_seen::DATE AS valid_from,
       later.first_seen::DATE AS valid_to, later.first_seen IS NULL AS is_current
FROM keyed AS v
LEFT JOIN keyed AS later
  ON later.customer_key = v.customer_key + 1 AND later.person IS NOT DISTINCT FROM v.person
