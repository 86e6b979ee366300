WITH months AS (
    SELECT last_day(unnest(generate_series(
               date_trunc('month', min(valid_from)), max(valid_from), INTERVAL 1 MONTH
           ))) AS month_end
    FROM dim_customers
),
versions AS (
    SELECT *, last_day(min(valid_from) OVER (PARTITION BY customer_unique_id)) AS first_month_end
    FROM dim_customers
    WHERE customer_unique_id IS NOT NULL
)
SELECT month_end, customer_state, count(DISTINCT customer_unique_id) AS customers,
       count(DISTINCT customer_unique_id) FILTER (first_month_end = month_end) AS new_customers
FROM months
JOIN versions ON valid_from <= month_end AND month_end < coalesce(valid_to, DATE 'infinity')
GROUP BY ALL
