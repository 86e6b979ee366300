SELECT order_id, coalesce(i.n, 0) AS item_rows, coalesce(f.n, 0) AS fact_rows,
       if(fact_rows < item_rows, 'lost', 'multiplied') AS finding
FROM (SELECT order_id, count(*) AS n FROM clean_order_items GROUP BY order_id) AS i
FULL JOIN (SELECT order_id, count(*) AS n FROM fact_sales GROUP BY order_id) AS f USING (order_id)
WHERE item_rows <> fact_rows
