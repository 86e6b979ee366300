WITH RECURSIVE records AS (
    SELECT DISTINCT customer_id, customer_unique_id AS person
    FROM raw_customers
    WHERE person IS NOT NULL
),
links AS (
    SELECT DISTINCT a.person, b.person AS other
    FROM records AS a
    JOIN records AS b USING (customer_id)
),
reach (person, other) AS (
    SELECT person, person FROM records
    UNION
    SELECT r.person, l.other FROM reach AS r JOIN links AS l ON l.person = r.other
)
SELECT person AS customer_unique_id, min(other) AS identity_id, count(*) AS group_size
FROM reach
GROUP BY person
