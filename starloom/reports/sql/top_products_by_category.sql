WITH earned AS (
    SELECT purchase_month, category, product_id, count(*) AS units,
           coalesce(sum(product_unit_price), 0) AS revenue
    FROM sales
    GROUP BY ALL
)
SELECT purchase_month, category,
       row_number() OVER (peers ORDER BY revenue DESC, product_id)::INTEGER AS product_rank,
       product_id, units, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER peers, 0) AS revenue_share
FROM earned
WINDOW peers AS (PARTITION BY purchase_month, category)
QUALIFY product_rank <= 10
