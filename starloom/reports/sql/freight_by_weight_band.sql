SELECT CASE WHEN grams IS NULL THEN 'unknown'
            WHEN grams < 500 THEN 'light'
            WHEN grams < 2000 THEN 'medium'
            WHEN grams < 10000 THEN 'heavy'
            ELSE 'bulky'
       END AS weight_band,
       customer_state, count(*) AS units, count(*) FILTER (s.freight_value = 0) AS free_units,
       sum(s.freight_value) AS freight_value,
       sum(s.freight_value)::DOUBLE / sum(grams) * 1000 AS freight_per_kg
FROM sales AS s
LEFT JOIN (
    SELECT product_id, max(product_weight_g) AS grams
    FROM typed_products
    GROUP BY product_id
    HAVING grams > 0
) USING (product_id)
WHERE s.freight_value IS NOT NULL
GROUP BY ALL
