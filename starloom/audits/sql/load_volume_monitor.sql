WITH arrivals (table_name, load_date) AS (
    SELECT 'raw_orders', _ingested_at::DATE FROM raw_orders
    UNION ALL SELECT 'raw_customers', _ingested_at::DATE FROM raw_customers
    UNION ALL SELECT 'raw_order_items', _ingested_at::DATE FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments', _ingested_at::DATE FROM raw_order_payments
),
calendar AS (
    SELECT table_name,
           unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM arrivals
    GROUP BY table_name
),
daily AS (
    SELECT c.*, count(a.load_date) AS row_count
    FROM calendar AS c
    LEFT JOIN arrivals AS a USING (table_name, load_date)
    GROUP BY ALL
)
SELECT *, CASE WHEN count(*) OVER earlier = 28 THEN sum(row_count) OVER earlier / 28 END AS baseline,
       CASE WHEN baseline IS NULL THEN 'no_baseline'
            WHEN row_count = 0 AND baseline > 0 THEN 'missing'
            WHEN row_count < baseline / 2 THEN 'low'
            WHEN row_count > baseline * 2 THEN 'high'
            ELSE 'ok'
       END AS flag
FROM daily
WINDOW earlier AS (
    PARTITION BY table_name ORDER BY load_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
)
