WITH arrivals (table_name, order_id, load_date) AS (
    SELECT 'raw_orders', order_id, _ingested_at::DATE FROM raw_orders
    UNION ALL SELECT 'raw_order_items', order_id, _ingested_at::DATE FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments', order_id, _ingested_at::DATE FROM raw_order_payments
),
lags AS (
    SELECT table_name, (load_date - purchased)::INTEGER AS lag_days, count(*) AS row_count
    FROM arrivals
    LEFT JOIN (
        SELECT order_id, min(order_purchase_timestamp)::DATE AS purchased
        FROM typed_orders
        GROUP BY order_id
    ) USING (order_id)
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(row_count) FILTER (lag_days <= l.lag_days) / sum(row_count)
    FROM lags
    WHERE table_name = l.table_name AND lag_days IS NOT NULL
) AS cumulative_share
FROM lags AS l
