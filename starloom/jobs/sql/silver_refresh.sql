WITH stored AS (
    SELECT 'clean_orders' AS table_name, (SELECT count(*) FROM raw_orders) AS raw_rows,
           count(*) AS published_rows, list_sum([UNPACK(count(*) - count(COLUMNS(*)))]) AS nulls,
           true AS gated
    FROM clean_orders
    UNION ALL
    SELECT 'clean_order_payments', (SELECT count(*) FROM raw_order_payments),
           count(*), list_sum([UNPACK(count(*) - count(COLUMNS(*)))]), true
    FROM clean_order_payments
    UNION ALL
    SELECT 'clean_products', (SELECT count(*) FROM raw_products),
           count(*), list_sum([UNPACK(count(*) - count(COLUMNS(*)))]), true
    FROM clean_products
    UNION ALL
    SELECT 'clean_order_items', (SELECT count(*) FROM raw_order_items),
           count(*), list_sum([UNPACK(count(*) - count(COLUMNS(*)))]), false
    FROM clean_order_items
    UNION ALL
    SELECT 'clean_customers', (SELECT count(*) FROM raw_customers),
           count(*), list_sum([UNPACK(count(*) - count(COLUMNS(*)))]), false
    FROM clean_customers
)
SELECT table_name, raw_rows, CASE WHEN gated THEN published_rows END AS expected_rows,
       published_rows, nulls::BIGINT AS null_cells, gated
FROM stored
