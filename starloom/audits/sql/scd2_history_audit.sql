WITH candidate AS (
    SELECT customer_unique_id, valid_from, coalesce(change_date, d.valid_to) AS valid_to
    FROM dim_customers AS d
    LEFT JOIN (
        SELECT unnest(differing) AS customer_key, change_date FROM judged_changes
    ) USING (customer_key)
    UNION ALL
    SELECT customer_unique_id, change_date, NULL
    FROM judged_changes
    WHERE verdict IN ('new', 'changed', 'back_dated')
),
compared AS (
    SELECT *, (
        SELECT count(*)
        FROM candidate AS o
        WHERE o.customer_unique_id IS NOT DISTINCT FROM v.customer_unique_id
          AND o.valid_from IS NOT NULL AND v.valid_from IS NOT NULL
          AND greatest(o.valid_from, v.valid_from) < least(o.valid_to, v.valid_to, DATE 'infinity')
    ) AS sharing
    FROM candidate AS v
)
SELECT customer_unique_id, count(*) AS versions,
       count(*) FILTER (valid_to IS NULL) AS current_versions,
       count(*) FILTER (valid_from IS NULL) AS undated_versions,
       count(*) FILTER (valid_from = valid_to) AS empty_versions,
       count(*) FILTER (valid_from > valid_to) AS inverted_versions,
       count(*) FILTER (sharing > 1) AS overlapping_versions
FROM compared
GROUP BY customer_unique_id
HAVING current_versions <> 1
    OR undated_versions + empty_versions + inverted_versions + overlapping_versions > 0
