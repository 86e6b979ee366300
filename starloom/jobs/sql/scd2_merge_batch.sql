SELECT d.* REPLACE (coalesce(change_date, valid_to) AS valid_to,
                    is_current AND change_date IS NULL AS is_current)
FROM dim_customers AS d
LEFT JOIN (
    SELECT unnest(differing) AS customer_key, change_date
    FROM judged_changes
    WHERE verdict = 'changed'
) USING (customer_key)
UNION ALL
SELECT (SELECT count(*) FROM dim_customers) + row_number() OVER (ORDER BY customer_unique_id),
       * EXCLUDE (verdict, differing), NULL, true
FROM judged_changes
WHERE verdict IN ('new', 'changed')
