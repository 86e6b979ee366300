SELECT date_trunc('month', purchase_date)::DATE AS purchase_month, customer_state,
       count(*) AS order_count, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
       count(*) FILTER (delivered_date > estimated_date) AS late_orders,
       late_orders / nullif(count(estimated_date), 0) AS late_share
FROM (SELECT *, (delivered_date - purchase_date)::INTEGER AS days FROM fact_orders)
WHERE order_status = 'delivered' AND days >= 0
GROUP BY purchase_month, customer_state
