-- Schedule replayed: ledger seeded at the epoch, runs at 2024-04-01, 2024-07-01, 2024-10-01
-- and 2025-01-01; a row's batch is the first run at or after its file time.
WITH customers_bronze_window AS (
    SELECT *,
           CASE
                WHEN file_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN TIMESTAMP '2024-04-01 00:00:00'
                WHEN file_time <= TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN TIMESTAMP '2024-07-01 00:00:00'
                WHEN file_time <= TIMESTAMPTZ '2024-10-01 00:00:00+00' THEN TIMESTAMP '2024-10-01 00:00:00'
                WHEN file_time <= TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN TIMESTAMP '2025-01-01 00:00:00'
           END AS process_ts
    FROM bank_customers
    WHERE file_time > TIMESTAMPTZ '1970-01-01 00:00:00+00' AND file_time <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
),
customers_bronze_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customerId
        ORDER BY process_ts DESC, file_time DESC, source_file DESC, firstName DESC NULLS LAST,
                 lastName DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST,
                 gender DESC NULLS LAST, address DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
    FROM customers_bronze_window WHERE customerId IS NOT NULL
),
customers_bronze AS (
    SELECT customerId, firstName, lastName, phone, email, gender, address, is_active, source_file AS inputFile, process_ts FROM customers_bronze_ranked WHERE rn = 1
    UNION ALL
    SELECT customerId, firstName, lastName, phone, email, gender, address, is_active, source_file AS inputFile, process_ts FROM customers_bronze_window WHERE customerId IS NULL
),
customers_silver AS (
    SELECT customerId AS customer_id, firstName AS first_name, lastName AS last_name,
           phone AS phone_number, email, gender, address AS customer_address,
           is_active AS active_status, inputFile, process_ts
    FROM customers_bronze
)
SELECT * FROM customers_silver
