WITH counts AS (
    SELECT customerId, count(*) AS n FROM bank_customers WHERE customerId IS NOT NULL GROUP BY 1
),
wanted AS (SELECT customerId FROM counts ORDER BY n DESC, customerId LIMIT 1)
SELECT customerId, firstName, lastName, phone, email, gender, address, is_active, source_file,
       timezone('UTC', file_time) AS file_time
FROM bank_customers
WHERE customerId = (SELECT customerId FROM wanted)
