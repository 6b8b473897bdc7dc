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
labels AS (SELECT src AS customerId, min(dst) AS cluster_id FROM reach GROUP BY 1),
delivered AS (SELECT * FROM bank_customers JOIN labels USING (customerId)),
persons AS (
    SELECT cluster_id, count(DISTINCT customerId) AS customer_ids,
           timezone('UTC', max(file_time)) AS last_seen
    FROM delivered GROUP BY 1
)
SELECT cluster_id AS person_id, customer_ids, last_seen,
       (SELECT firstName FROM delivered d WHERE d.cluster_id = p.cluster_id
            AND lower(regexp_replace(firstName, '^\s+|\s+$', '', 'g')) NOT IN ('', 'n/a')
        ORDER BY file_time DESC, source_file DESC, firstName LIMIT 1) AS firstName,
       (SELECT lastName FROM delivered d WHERE d.cluster_id = p.cluster_id
            AND lower(regexp_replace(lastName, '^\s+|\s+$', '', 'g')) NOT IN ('', 'n/a')
        ORDER BY file_time DESC, source_file DESC, lastName LIMIT 1) AS lastName,
       (SELECT phone FROM delivered d WHERE d.cluster_id = p.cluster_id
            AND lower(regexp_replace(phone, '^\s+|\s+$', '', 'g')) NOT IN ('', 'n/a')
        ORDER BY file_time DESC, source_file DESC, phone LIMIT 1) AS phone,
       (SELECT email FROM delivered d WHERE d.cluster_id = p.cluster_id
            AND lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) NOT IN ('', 'n/a')
        ORDER BY file_time DESC, source_file DESC, email LIMIT 1) AS email,
       (SELECT gender FROM delivered d WHERE d.cluster_id = p.cluster_id
            AND lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) NOT IN ('', 'n/a')
        ORDER BY file_time DESC, source_file DESC, gender LIMIT 1) AS gender,
       (SELECT address FROM delivered d WHERE d.cluster_id = p.cluster_id
            AND lower(regexp_replace(address, '^\s+|\s+$', '', 'g')) NOT IN ('', 'n/a')
        ORDER BY file_time DESC, source_file DESC, address LIMIT 1) AS address,
       (SELECT is_active FROM delivered d WHERE d.cluster_id = p.cluster_id
            AND lower(regexp_replace(is_active, '^\s+|\s+$', '', 'g')) NOT IN ('', 'n/a')
        ORDER BY file_time DESC, source_file DESC, is_active LIMIT 1) AS is_active
FROM persons p
