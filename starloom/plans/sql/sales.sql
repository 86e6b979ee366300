-- Fact rows with their buyer's place at purchase and their product's least category.
SELECT f.*, date_trunc('month', order_purchase_date)::DATE AS purchase_month,
       d.customer_city, d.customer_state, category
FROM fact_sales AS f
JOIN dim_customers AS d USING (customer_key)
JOIN (
    SELECT product_id, min(product_category_name) AS category FROM dim_products GROUP BY product_id
) USING (product_id)
