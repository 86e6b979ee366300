SELECT order_purchase_date, category, count(*) AS units, count(DISTINCT order_id) AS order_count,
       sum(product_unit_price) AS goods_value, sum(freight_value) AS freight_value
FROM sales
WHERE order_purchase_date BETWEEN DATE '2023-11-01' AND DATE '2023-11-30'
GROUP BY ALL
