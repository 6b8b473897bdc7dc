-- Schedule replayed: ledger seeded at the epoch, runs at 2024-04-01, 2024-07-01, 2024-10-01
-- and 2025-01-01; a row's batch is the first run at or after its file time.
WITH loans_silver AS (
    SELECT CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS date,
           customerId AS customer_id, paymentPeriod AS payment_period, loanAmount AS loan_amount,
           currencyType AS currency_type, evaluationChannel AS evaluation_channel, interest_rate,
           source_file AS inputFile, process_ts
    FROM (SELECT *,
           CASE
                WHEN file_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN TIMESTAMP '2024-04-01 00:00:00'
                WHEN file_time <= TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN TIMESTAMP '2024-07-01 00:00:00'
                WHEN file_time <= TIMESTAMPTZ '2024-10-01 00:00:00+00' THEN TIMESTAMP '2024-10-01 00:00:00'
                WHEN file_time <= TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN TIMESTAMP '2025-01-01 00:00:00'
           END AS process_ts
    FROM loan_txns
    WHERE file_time > TIMESTAMPTZ '1970-01-01 00:00:00+00' AND file_time <= TIMESTAMPTZ '2025-01-01 00:00:00+00')
),
drivers_silver_filled AS (
    SELECT date, customerId AS customer_id,
           coalesce(monthly_salary, 1500) AS monthly_salary,
           coalesce(health_score, 100) AS health_score,
           CASE WHEN current_debt IS NULL OR isnan(current_debt) THEN 0.0 ELSE current_debt END
               AS current_debt,
           coalesce(category, 'OTHERS') AS category,
           source_file AS inputFile,
           CASE WHEN coalesce(health_score, 100) < 100 THEN 'True' ELSE 'False' END AS is_risk_customer,
           process_ts
    FROM (SELECT *,
           CASE
                WHEN file_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN TIMESTAMP '2024-04-01 00:00:00'
                WHEN file_time <= TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN TIMESTAMP '2024-07-01 00:00:00'
                WHEN file_time <= TIMESTAMPTZ '2024-10-01 00:00:00+00' THEN TIMESTAMP '2024-10-01 00:00:00'
                WHEN file_time <= TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN TIMESTAMP '2025-01-01 00:00:00'
           END AS process_ts
    FROM risk_drivers
    WHERE file_time > TIMESTAMPTZ '1970-01-01 00:00:00+00' AND file_time <= TIMESTAMPTZ '2025-01-01 00:00:00+00')
),
drivers_silver_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY process_ts DESC, inputFile DESC, date DESC NULLS LAST, monthly_salary DESC,
                 health_score DESC, current_debt DESC, category DESC, is_risk_customer DESC) AS rn
    FROM drivers_silver_filled WHERE customer_id IS NOT NULL
),
drivers_silver AS (
    SELECT date, customer_id, monthly_salary, health_score, current_debt, category, inputFile,
           is_risk_customer, process_ts
    FROM drivers_silver_ranked WHERE rn = 1
    UNION ALL
    SELECT date, customer_id, monthly_salary, health_score, current_debt, category, inputFile,
           is_risk_customer, process_ts
    FROM drivers_silver_filled WHERE customer_id IS NULL
),
customers_bronze_window AS (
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
),
per_currency AS (
    SELECT customer_id, currency_type, count(*) AS loan_count,
           sum(loan_amount) AS total_loan_amount,
           min(date) AS first_loan_date, max(date) AS last_loan_date
    FROM loans_silver WHERE customer_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT p.customer_id, p.currency_type, p.loan_count, p.total_loan_amount, p.first_loan_date,
       p.last_loan_date, c.active_status, d.is_risk_customer
FROM per_currency p
LEFT JOIN customers_silver c ON p.customer_id = c.customer_id
LEFT JOIN drivers_silver d ON p.customer_id = d.customer_id
