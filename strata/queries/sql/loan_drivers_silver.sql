-- Schedule replayed: ledger seeded at the epoch, runs at 2024-04-01, 2024-07-01, 2024-10-01
-- and 2025-01-01; a row's batch is the first run at or after its file time.
WITH drivers_silver_filled AS (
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
)
SELECT * FROM drivers_silver
