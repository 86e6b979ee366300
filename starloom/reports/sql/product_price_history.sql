WITH quoted AS (
    SELECT product_id, order_purchase_timestamp::DATE AS day, price, count(*) AS n
    FROM clean_order_items
    JOIN clean_orders USING (order_id)
    WHERE product_id IS NOT NULL AND price IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT *
    FROM (
        SELECT product_id, day, first(price ORDER BY n DESC, price DESC) AS price
        FROM quoted
        GROUP BY ALL
    )
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY day)
)
SELECT s.product_id, s.day AS valid_from,
       lead(s.day) OVER (PARTITION BY s.product_id ORDER BY s.day) AS valid_to,
       valid_to IS NULL AS is_current, s.price, sum(q.n)::BIGINT AS units
FROM quoted AS q
ASOF JOIN starts AS s ON q.product_id = s.product_id AND q.day >= s.day
GROUP BY s.product_id, s.day, s.price
