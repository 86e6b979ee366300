SELECT f.order_id, f.order_item_id, f.customer_unique_id, f.order_purchase_date,
       closed.valid_from AS old_valid_from, closed.customer_city AS old_city,
       c.change_date AS new_valid_from, c.customer_city AS new_city
FROM fact_sales AS f
JOIN scd2_merge_batch AS closed USING (customer_key)
JOIN latest_changes AS c ON c.customer_unique_id = f.customer_unique_id
WHERE f.order_purchase_date >= closed.valid_to
