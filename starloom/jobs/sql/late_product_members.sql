SELECT i.product_id, count(*) AS item_rows, sum(price) AS goods_value,
       n.product_id IS NOT NULL AS resolved,
       coalesce(n.product_category_name, 'unknown') AS product_category_name, n.product_weight_g
FROM clean_order_items AS i
ANTI JOIN raw_products USING (product_id)
LEFT JOIN typed_next_products AS n ON n.product_id = i.product_id AND n.is_latest
WHERE i.product_id IS NOT NULL
GROUP BY ALL
