WITH earned AS (
    SELECT product_id, count(order_id) AS units, coalesce(sum(product_unit_price), 0) AS revenue
    FROM (SELECT DISTINCT product_id FROM dim_products WHERE product_id IS NOT NULL)
    LEFT JOIN fact_sales USING (product_id)
    GROUP BY product_id
),
ranked AS (
    SELECT product_id, row_number() OVER best_first AS revenue_rank,
           sum(revenue) OVER best_first AS so_far, sum(revenue) OVER () AS total
    FROM earned
    WHERE revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, units, revenue, revenue_rank, so_far::DOUBLE / total AS cumulative_share,
       CASE WHEN total IS NULL THEN 'none'
            WHEN 100 * (so_far - revenue) < 80 * total THEN 'A'
            WHEN 100 * (so_far - revenue) < 95 * total THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM earned
LEFT JOIN ranked USING (product_id)
