WITH checked AS (
    SELECT fact_id IS NULL AS fact_id_present,
           count(fact_id) OVER (PARTITION BY fact_id) > 1 AS fact_id_unique,
           d.customer_key IS NULL AS customer_key_known,
           order_purchase_date < d.valid_from OR order_purchase_date >= d.valid_to
               AS version_covers_purchase,
           NOT EXISTS (FROM dim_products WHERE product_id = f.product_id) AS product_listed,
           order_products_total_sale IS DISTINCT FROM sum(product_unit_price) OVER whole_order
               OR order_freight_value IS DISTINCT FROM sum(freight_value) OVER whole_order
               AS order_totals_add_up
    FROM fact_sales AS f
    LEFT JOIN dim_customers AS d ON d.customer_key = f.customer_key
    WINDOW whole_order AS (PARTITION BY order_id)
)
UNPIVOT (SELECT count(nullif(COLUMNS(*), false)) FROM checked)
ON COLUMNS(*) INTO NAME rule VALUE violating_rows
