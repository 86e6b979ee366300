WITH compared AS (
    SELECT *, row_number() OVER in_turn AS n, lag(customer_city) OVER in_turn AS earlier_city
    FROM purchases
    WHERE customer_unique_id IS NOT NULL
    WINDOW in_turn AS (
        PARTITION BY customer_unique_id
        ORDER BY order_purchase_timestamp NULLS FIRST, order_id NULLS FIRST,
                 customer_city NULLS FIRST
    )
),
starts AS (
    SELECT customer_unique_id, n,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY n) AS stay_number,
           customer_city AS city
    FROM compared
    WHERE earlier_city IS NULL OR earlier_city <> customer_city
)
SELECT customer_unique_id, stay_number, city AS customer_city,
       min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase, count(*) AS purchases
FROM compared
ASOF JOIN starts USING (customer_unique_id, n)
GROUP BY ALL
