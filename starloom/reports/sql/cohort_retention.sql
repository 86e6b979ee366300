WITH dated AS (
    SELECT *, date_trunc('month', min(purchase_date) OVER (PARTITION BY customer_unique_id))::DATE
           AS cohort_month
    FROM fact_orders
    WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL
)
SELECT cohort_month, datediff('month', cohort_month, purchase_date)::INTEGER AS month_offset,
       cohort_size, count(DISTINCT customer_unique_id) AS active_customers, count(*) AS order_count,
       coalesce(sum(goods_value), 0) AS revenue, active_customers / cohort_size AS retention
FROM dated
JOIN (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM dated GROUP BY ALL
) USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_size
