SELECT grouping(purchase_month, customer_state, category)::INTEGER AS grouping_level,
       purchase_month, customer_state, category, count(*) AS units,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_unique_id) AS customer_count,
       sum(product_unit_price) AS goods_value, sum(freight_value) AS freight_value
FROM sales
GROUP BY CUBE (purchase_month, customer_state, category)
HAVING units > 0
