WITH stays AS (
    SELECT *, lead(customer_city) OVER in_turn AS to_city,
           lead(customer_state) OVER in_turn AS to_state
    FROM dim_customers
    WHERE customer_unique_id IS NOT NULL
      AND valid_from IS NOT NULL
      AND valid_to IS DISTINCT FROM valid_from
    WINDOW in_turn AS (PARTITION BY customer_unique_id ORDER BY valid_from)
)
SELECT customer_state AS from_state, to_state, count(*) AS moves,
       count(DISTINCT customer_unique_id) AS movers, avg(valid_to - valid_from) AS mean_stay_days
FROM stays
WHERE customer_city <> to_city OR customer_state <> to_state
GROUP BY ALL
