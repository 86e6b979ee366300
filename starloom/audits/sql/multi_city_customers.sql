SELECT customer_unique_id, count(DISTINCT customer_city) AS city_count, count(*) AS record_count
FROM raw_customers
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
HAVING city_count > 1
