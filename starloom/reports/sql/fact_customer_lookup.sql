SELECT customer_unique_id, product_id, count(*) AS units, sum(product_unit_price) AS goods_value,
       min(order_purchase_date) AS first_date, max(order_purchase_date) AS last_date,
       count(DISTINCT customer_key) AS version_count
FROM fact_sales
SEMI JOIN stg_customer_changes USING (customer_unique_id)
GROUP BY ALL
