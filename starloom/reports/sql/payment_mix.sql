WITH paid AS (
    SELECT order_id, count(*) AS payments, sum(payment_value) AS paid,
           sum(payment_installments) AS instalments,
           string_agg(DISTINCT method, '+' ORDER BY method) AS methods
    FROM (SELECT *, coalesce(payment_type, 'unknown') AS method FROM clean_order_payments)
    GROUP BY order_id
)
SELECT purchase_month, methods, count(*) AS order_count, sum(payments)::BIGINT AS payment_count,
       sum(paid) AS paid_value, avg(instalments) AS mean_installments
FROM paid
JOIN (
    SELECT order_id, date_trunc('month', min(order_purchase_timestamp))::DATE AS purchase_month
    FROM clean_orders
    GROUP BY order_id
) USING (order_id)
GROUP BY ALL
