WITH RECURSIVE members AS (SELECT DISTINCT order_id, category FROM sales),
total AS (SELECT count(DISTINCT order_id) AS n FROM members),
contained (order_id, chosen) AS (
    SELECT order_id, [category] FROM members
    UNION ALL
    SELECT order_id, list_append(chosen, category)
    FROM (
        SELECT *
        FROM contained
        QUALIFY count(*) OVER (PARTITION BY chosen) >= greatest(5, (SELECT n / 500 FROM total))
    )
    JOIN members USING (order_id)
    WHERE category > chosen[-1]
)
SELECT array_to_string(chosen, '|') AS categories, len(chosen)::INTEGER AS set_size,
       count(*) AS order_count, count(*) / (SELECT n FROM total) AS support
FROM contained
GROUP BY chosen
HAVING count(*) >= greatest(5, (SELECT n / 500 FROM total))
