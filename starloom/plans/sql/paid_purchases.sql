-- Paid purchases with the customer version that was valid on their date.
SELECT p.order_id, p.order_status, p.order_purchase_date,
       p.order_delivered_customer_date::DATE AS order_delivered_date,
       total_payment_installments, d.customer_key, d.customer_unique_id, d.valid_from
FROM purchases AS p
JOIN dim_customers AS d
  ON d.customer_unique_id = p.customer_unique_id
 AND d.valid_from <= p.order_purchase_date
 AND (p.order_purchase_date < d.valid_to OR d.valid_to IS NULL)
JOIN (
    SELECT order_id, sum(payment_installments)::BIGINT AS total_payment_installments
    FROM clean_order_payments
    GROUP BY order_id
) USING (order_id)
