WITH priced AS (
    SELECT order_id, order_item_id, product_id, price,
           quantile_disc(price, 0.5) OVER product AS median_price,
           count(*) OVER product >= 5 AND median_price > 0 AS comparable
    FROM clean_order_items
    WHERE product_id IS NOT NULL AND price IS NOT NULL
    WINDOW product AS (PARTITION BY product_id)
)
SELECT * EXCLUDE (comparable),
       CASE WHEN price <= 0 THEN 'not_positive'
            WHEN comparable AND price > 5 * median_price THEN 'too_high'
            WHEN comparable AND 5 * price < median_price THEN 'too_low'
       END AS finding
FROM priced
WHERE finding IS NOT NULL
