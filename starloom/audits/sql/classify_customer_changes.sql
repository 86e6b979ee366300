SELECT s.*, count(*) AS copies,
       CASE WHEN s.customer_unique_id IS NULL THEN 'null_key'
            WHEN s.change_date IS NULL THEN 'null_date'
            ELSE coalesce(j.verdict, 'superseded')
       END AS action
FROM stg_customer_changes AS s
LEFT JOIN judged_changes AS j
  ON j.customer_unique_id = s.customer_unique_id
 AND j.change_date = s.change_date
 AND [j.customer_city, j.customer_state, j.customer_zip_code_prefix] IS NOT DISTINCT FROM
     [s.customer_city, s.customer_state, s.customer_zip_code_prefix]
GROUP BY ALL
