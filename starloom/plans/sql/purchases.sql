-- Every pair of a delivered order row and a customer row made for it.
SELECT *, order_purchase_timestamp::DATE AS order_purchase_date
FROM clean_orders
JOIN clean_customers USING (customer_id)
