WITH lent AS (
    SELECT row_number() OVER () AS loan, customerId, currencyType, loanAmount,
           CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS day
    FROM loan_txns
),
drivers AS (
    SELECT customerId, file_time, source_file, coalesce(health_score < 100, false) AS risky,
           CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS day
    FROM risk_drivers
),
pairs AS (
    SELECT loan, d.day <= l.day AS known_then, (d.day, d.file_time, d.source_file, d.risky) AS state
    FROM lent l JOIN drivers d ON d.customerId = l.customerId AND d.day IS NOT NULL
),
states AS (
    SELECT loan, max(state) FILTER (known_then) AS at_loan, max(state) AS latest FROM pairs GROUP BY 1
)
SELECT currencyType, CASE at_loan[4] WHEN true THEN 'True' WHEN false THEN 'False' END AS risk_at_loan,
       CASE latest[4] WHEN true THEN 'True' WHEN false THEN 'False' END AS risk_now,
       count(*) AS loans, sum(loanAmount) AS total_amount
FROM lent LEFT JOIN states USING (loan)
WHERE day IS NOT NULL
GROUP BY 1, 2, 3
