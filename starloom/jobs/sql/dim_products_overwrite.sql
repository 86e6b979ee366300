WITH older AS (SELECT * EXCLUDE (raw) FROM typed_products),
newer AS (SELECT * EXCLUDE (is_latest) FROM typed_next_products),
one_sided AS ((FROM older EXCEPT FROM newer) UNION (FROM newer EXCEPT FROM older))
SELECT product_id,
       CASE WHEN NOT EXISTS (FROM older WHERE product_id = p.product_id) THEN 'added'
            WHEN listings IS NULL THEN 'removed'
            WHEN EXISTS (FROM one_sided WHERE product_id = p.product_id) THEN 'changed'
            ELSE 'same'
       END AS change_type,
       coalesce(listings, 0) AS stored_rows, category AS product_category_name
FROM (SELECT product_id FROM older UNION SELECT product_id FROM newer) AS p
LEFT JOIN (
    SELECT product_id, count(*) AS listings, min(product_category_name) AS category
    FROM newer
    GROUP BY product_id
) USING (product_id)
WHERE product_id IS NOT NULL
