WITH daily AS (
    SELECT category, purchase_month, order_purchase_date AS day,
           coalesce(sum(product_unit_price), 0) AS revenue
    FROM sales
    GROUP BY ALL
)
SELECT d.category, d.day AS order_purchase_date, d.revenue,
       sum(e.revenue) FILTER (e.day > d.day - 7) AS revenue_7d,
       sum(e.revenue) FILTER (e.purchase_month = d.purchase_month) AS revenue_month_to_date,
       coalesce(sum(e.revenue) FILTER (e.day = d.day - 364), 0) AS revenue_year_before,
       (d.revenue - revenue_year_before)::DOUBLE / nullif(revenue_year_before, 0) AS growth
FROM daily AS d
JOIN daily AS e ON e.category = d.category AND e.day <= d.day
GROUP BY d.category, d.day, d.revenue
