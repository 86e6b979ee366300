SELECT order_purchase_date,
       order_purchase_date BETWEEN DATE '2023-11-01' AND DATE '2023-11-30' AS backfilled,
       count(*) AS fact_rows, count(DISTINCT order_id) AS order_count,
       sum(price) AS goods_value, sum(freight_value) AS freight_value
FROM paid_purchases
JOIN typed_items USING (order_id)
JOIN dim_products USING (product_id)
WHERE backfilled OR _ingested_at < TIMESTAMP '2023-12-01'
GROUP BY ALL
