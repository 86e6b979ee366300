WITH RECURSIVE members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM delivered_baskets
),
links AS (
    SELECT a.product_id, b.product_id AS other
    FROM members AS a
    JOIN members AS b USING (order_id)
    GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
    HAVING count(*) >= 2 AND 10 * count(*) >= a.baskets + b.baskets - count(*)
),
reach (product_id, other) AS (
    SELECT product_id, product_id FROM members
    UNION
    SELECT r.product_id, l.other FROM reach AS r JOIN links AS l ON l.product_id = r.other
)
SELECT product_id, min(other) AS family_id, count(*) AS family_size FROM reach GROUP BY product_id
