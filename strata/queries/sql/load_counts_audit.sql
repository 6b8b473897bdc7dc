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
)
SELECT inputFile, process_ts, count(*) AS row_count FROM loans_silver GROUP BY 1, 2
