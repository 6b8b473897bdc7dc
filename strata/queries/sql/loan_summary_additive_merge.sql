-- Stored summary A after the run at 2024-04-01, new summary B after the run at 2025-01-01
-- (ledger seeded at the epoch); B is added into A: matched groups add every measure.
WITH loans_a AS (
    SELECT CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS date,
           customerId AS customer_id, paymentPeriod AS payment_period, loanAmount AS loan_amount,
           currencyType AS currency_type, evaluationChannel AS evaluation_channel, interest_rate,
           source_file AS inputFile, process_ts
    FROM (SELECT *,
           CASE
                WHEN file_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN TIMESTAMP '2024-04-01 00:00:00'
           END AS process_ts
    FROM loan_txns
    WHERE file_time > TIMESTAMPTZ '1970-01-01 00:00:00+00' AND file_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00')
),
drivers_a_filled AS (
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
           END AS process_ts
    FROM risk_drivers
    WHERE file_time > TIMESTAMPTZ '1970-01-01 00:00:00+00' AND file_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00')
),
drivers_a_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY process_ts DESC, inputFile DESC, date DESC NULLS LAST, monthly_salary DESC,
                 health_score DESC, current_debt DESC, category DESC, is_risk_customer DESC) AS rn
    FROM drivers_a_filled WHERE customer_id IS NOT NULL
),
drivers_a AS (
    SELECT date, customer_id, monthly_salary, health_score, current_debt, category, inputFile,
           is_risk_customer, process_ts
    FROM drivers_a_ranked WHERE rn = 1
    UNION ALL
    SELECT date, customer_id, monthly_salary, health_score, current_debt, category, inputFile,
           is_risk_customer, process_ts
    FROM drivers_a_filled WHERE customer_id IS NULL
),
features_a AS (
    SELECT l.date, l.customer_id, l.payment_period, l.loan_amount, l.currency_type,
           l.evaluation_channel, l.interest_rate, d.monthly_salary, d.health_score,
           d.current_debt, d.category, d.is_risk_customer
    FROM loans_a l LEFT JOIN drivers_a d ON l.customer_id = d.customer_id
),
a AS (
    SELECT date, payment_period, currency_type, evaluation_channel, category,
           sum(loan_amount) AS total_loan_amount, avg(loan_amount) AS avg_loan_amount,
           sum(current_debt) AS sum_current_debt, avg(interest_rate) AS avg_interest_rate,
           max(interest_rate) AS max_interest_rate, min(interest_rate) AS min_interest_rate,
           avg(health_score) AS avg_health_score, avg(monthly_salary) AS avg_monthly_salary
    FROM features_a
    GROUP BY 1, 2, 3, 4, 5
),
loans_b AS (
    SELECT CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS date,
           customerId AS customer_id, paymentPeriod AS payment_period, loanAmount AS loan_amount,
           currencyType AS currency_type, evaluationChannel AS evaluation_channel, interest_rate,
           source_file AS inputFile, process_ts
    FROM (SELECT *,
           CASE
                WHEN file_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN TIMESTAMP '2024-04-01 00:00:00'
                WHEN file_time <= TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN TIMESTAMP '2025-01-01 00:00:00'
           END AS process_ts
    FROM loan_txns
    WHERE file_time > TIMESTAMPTZ '1970-01-01 00:00:00+00' AND file_time <= TIMESTAMPTZ '2025-01-01 00:00:00+00')
),
drivers_b_filled AS (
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
                WHEN file_time <= TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN TIMESTAMP '2025-01-01 00:00:00'
           END AS process_ts
    FROM risk_drivers
    WHERE file_time > TIMESTAMPTZ '1970-01-01 00:00:00+00' AND file_time <= TIMESTAMPTZ '2025-01-01 00:00:00+00')
),
drivers_b_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY process_ts DESC, inputFile DESC, date DESC NULLS LAST, monthly_salary DESC,
                 health_score DESC, current_debt DESC, category DESC, is_risk_customer DESC) AS rn
    FROM drivers_b_filled WHERE customer_id IS NOT NULL
),
drivers_b AS (
    SELECT date, customer_id, monthly_salary, health_score, current_debt, category, inputFile,
           is_risk_customer, process_ts
    FROM drivers_b_ranked WHERE rn = 1
    UNION ALL
    SELECT date, customer_id, monthly_salary, health_score, current_debt, category, inputFile,
           is_risk_customer, process_ts
    FROM drivers_b_filled WHERE customer_id IS NULL
),
features_b AS (
    SELECT l.date, l.customer_id, l.payment_period, l.loan_amount, l.currency_type,
           l.evaluation_channel, l.interest_rate, d.monthly_salary, d.health_score,
           d.current_debt, d.category, d.is_risk_customer
    FROM loans_b l LEFT JOIN drivers_b d ON l.customer_id = d.customer_id
),
b AS (
    SELECT date, payment_period, currency_type, evaluation_channel, category,
           sum(loan_amount) AS total_loan_amount, avg(loan_amount) AS avg_loan_amount,
           sum(current_debt) AS sum_current_debt, avg(interest_rate) AS avg_interest_rate,
           max(interest_rate) AS max_interest_rate, min(interest_rate) AS min_interest_rate,
           avg(health_score) AS avg_health_score, avg(monthly_salary) AS avg_monthly_salary
    FROM features_b
    GROUP BY 1, 2, 3, 4, 5
),
matched AS (
    SELECT a.date, a.payment_period, a.currency_type, a.evaluation_channel, a.category,
           a.total_loan_amount + b.total_loan_amount AS total_loan_amount, a.avg_loan_amount + b.avg_loan_amount AS avg_loan_amount, a.sum_current_debt + b.sum_current_debt AS sum_current_debt, a.avg_interest_rate + b.avg_interest_rate AS avg_interest_rate, a.max_interest_rate + b.max_interest_rate AS max_interest_rate, a.min_interest_rate + b.min_interest_rate AS min_interest_rate, a.avg_health_score + b.avg_health_score AS avg_health_score, a.avg_monthly_salary + b.avg_monthly_salary AS avg_monthly_salary
    FROM a JOIN b ON a.date = b.date AND a.payment_period = b.payment_period AND a.currency_type = b.currency_type AND a.evaluation_channel = b.evaluation_channel AND a.category = b.category
)
SELECT * FROM matched
UNION ALL
SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE a.date = b.date AND a.payment_period = b.payment_period AND a.currency_type = b.currency_type AND a.evaluation_channel = b.evaluation_channel AND a.category = b.category)
UNION ALL
SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.date = b.date AND a.payment_period = b.payment_period AND a.currency_type = b.currency_type AND a.evaluation_channel = b.evaluation_channel AND a.category = b.category)
