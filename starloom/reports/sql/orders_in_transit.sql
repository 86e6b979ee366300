SELECT snapshot_date, customer_state, count(*) AS open_orders,
       count(*) FILTER (estimated_date < snapshot_date) AS overdue_orders,
       coalesce(sum(goods_value), 0) AS open_value
FROM (
    SELECT *, unnest(range(purchase_date, delivered_date, INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM fact_orders
    WHERE order_status = 'delivered' AND purchase_date < delivered_date
)
GROUP BY ALL
