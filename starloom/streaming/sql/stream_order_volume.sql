SELECT date_trunc('day', order_purchase_timestamp)::TIMESTAMP - to_days(back) AS window_start,
       window_start + INTERVAL 7 DAYS AS window_end,
       count(*) FILTER (_ingested_at <= order_purchase_timestamp + INTERVAL 30 DAYS) AS order_rows,
       count(*) FILTER (_ingested_at > order_purchase_timestamp + INTERVAL 30 DAYS) AS late_rows
FROM (SELECT *, unnest(range(7)) AS back FROM typed_orders)
WHERE order_status = 'delivered'
  AND order_delivered_customer_date IS NOT NULL
  AND order_purchase_timestamp IS NOT NULL
GROUP BY window_start
