WITH RECURSIVE ids AS (
    SELECT DISTINCT customerId FROM bank_customers WHERE customerId IS NOT NULL
),
keys AS (
    SELECT DISTINCT customerId, key FROM (
        SELECT customerId, 'e:' || lower(trim(email)) AS key FROM bank_customers
        WHERE customerId IS NOT NULL AND contains(lower(trim(email)), '@')
        UNION ALL
        SELECT customerId, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') FROM bank_customers
        WHERE customerId IS NOT NULL AND length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7
    )
),
links AS (
    SELECT DISTINCT a.customerId AS src, b.customerId AS dst
    FROM keys a JOIN keys b ON a.key = b.key
),
reach(src, dst) AS (
    SELECT customerId, customerId FROM ids
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
),
labels AS (SELECT src AS customerId, min(dst) AS cluster_id FROM reach GROUP BY 1)
SELECT customerId, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM labels
