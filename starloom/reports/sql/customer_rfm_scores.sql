WITH people AS (
    SELECT customer_unique_id,
           (max(max(purchase_date)) OVER () - max(purchase_date))::INTEGER AS recency_days,
           count(*) AS order_count, coalesce(sum(goods_value), 0) AS spend
    FROM fact_orders
    WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM people
