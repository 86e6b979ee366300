WITH credits AS (
    SELECT customer_state, customer_city, product_unit_price AS price, true AS at_purchase
    FROM sales
    UNION ALL
    SELECT d.customer_state, d.customer_city, product_unit_price, false
    FROM fact_sales
    JOIN dim_customers AS d USING (customer_unique_id)
    WHERE d.is_current AND d.valid_from IS NOT NULL
)
SELECT customer_state, customer_city,
       count(*) FILTER (at_purchase) AS units_at_purchase,
       coalesce(sum(price) FILTER (at_purchase), 0) AS revenue_at_purchase,
       count(*) FILTER (NOT at_purchase) AS units_current,
       coalesce(sum(price) FILTER (NOT at_purchase), 0) AS revenue_current
FROM credits
GROUP BY ALL
