SELECT m.*,
       CASE WHEN NOT is_current THEN 'closed'
            WHEN verdict = 'new' THEN 'new_member'
            ELSE 'successor'
       END AS change
FROM (SELECT * FROM scd2_merge_batch EXCEPT SELECT * FROM dim_customers) AS m
JOIN judged_changes USING (customer_unique_id)
