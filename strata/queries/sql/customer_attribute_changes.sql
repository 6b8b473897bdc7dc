WITH h AS (
WITH rows AS (
    SELECT DISTINCT customerId, firstName, lastName, phone, email, gender, address, is_active,
           source_file, timezone('UTC', file_time) AS file_time
    FROM bank_customers WHERE customerId IS NOT NULL
),
flagged AS (
    SELECT *,
           CASE WHEN row_number() OVER w = 1
                  OR firstName IS DISTINCT FROM lag(firstName) OVER w
                  OR lastName IS DISTINCT FROM lag(lastName) OVER w
                  OR phone IS DISTINCT FROM lag(phone) OVER w
                  OR email IS DISTINCT FROM lag(email) OVER w
                  OR gender IS DISTINCT FROM lag(gender) OVER w
                  OR address IS DISTINCT FROM lag(address) OVER w
                  OR is_active IS DISTINCT FROM lag(is_active) OVER w
                THEN 1 ELSE 0 END AS new_version
    FROM rows
    WINDOW w AS (PARTITION BY customerId
                 ORDER BY file_time, source_file, firstName NULLS FIRST, lastName NULLS FIRST,
                          phone NULLS FIRST, email NULLS FIRST, gender NULLS FIRST,
                          address NULLS FIRST, is_active NULLS FIRST)
),
versions AS (
    SELECT * FROM flagged WHERE new_version = 1
)
SELECT customerId, firstName, lastName, phone, email, gender, address, is_active, source_file,
       file_time AS valid_from,
       lead(file_time) OVER v AS valid_to,
       lead(file_time) OVER v IS NULL AS is_current, row_number() OVER v AS version
FROM versions
WINDOW v AS (PARTITION BY customerId
             ORDER BY file_time, source_file, firstName NULLS FIRST, lastName NULLS FIRST,
                      phone NULLS FIRST, email NULLS FIRST, gender NULLS FIRST,
                      address NULLS FIRST, is_active NULLS FIRST)
),
changes AS (
    SELECT h.customerId, 'firstName' AS attribute, h.firstName IS DISTINCT FROM n.firstName AS changed FROM h JOIN h n ON n.customerId = h.customerId AND n.version = h.version + 1
    UNION ALL
    SELECT h.customerId, 'lastName' AS attribute, h.lastName IS DISTINCT FROM n.lastName AS changed FROM h JOIN h n ON n.customerId = h.customerId AND n.version = h.version + 1
    UNION ALL
    SELECT h.customerId, 'phone' AS attribute, h.phone IS DISTINCT FROM n.phone AS changed FROM h JOIN h n ON n.customerId = h.customerId AND n.version = h.version + 1
    UNION ALL
    SELECT h.customerId, 'email' AS attribute, h.email IS DISTINCT FROM n.email AS changed FROM h JOIN h n ON n.customerId = h.customerId AND n.version = h.version + 1
    UNION ALL
    SELECT h.customerId, 'gender' AS attribute, h.gender IS DISTINCT FROM n.gender AS changed FROM h JOIN h n ON n.customerId = h.customerId AND n.version = h.version + 1
    UNION ALL
    SELECT h.customerId, 'address' AS attribute, h.address IS DISTINCT FROM n.address AS changed FROM h JOIN h n ON n.customerId = h.customerId AND n.version = h.version + 1
    UNION ALL
    SELECT h.customerId, 'is_active' AS attribute, h.is_active IS DISTINCT FROM n.is_active AS changed FROM h JOIN h n ON n.customerId = h.customerId AND n.version = h.version + 1
)
SELECT customerId, attribute, sum(CAST(changed AS BIGINT)) AS changes
FROM changes
GROUP BY 1, 2
HAVING sum(CAST(changed AS BIGINT)) > 0
