-- What is still owed after k instalments is A * ((1 + r)^n - (1 + r)^k) / ((1 + r)^n - 1).
WITH lent AS (
    SELECT CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS day,
           currencyType, loanAmount AS amount, paymentPeriod AS n, interest_rate / 1200 AS r
    FROM loan_txns WHERE loanAmount > 0 AND paymentPeriod >= 1 AND interest_rate >= 0
),
due AS (
    SELECT *, unnest(range(1, n + 1)) AS i FROM lent WHERE day IS NOT NULL
),
parts AS (
    SELECT CAST(date_trunc('month', day) + to_months(CAST(i AS INTEGER)) AS DATE) AS month, currencyType,
           CASE WHEN r = 0 THEN amount / n
                ELSE amount * (pow(1 + r, i) - pow(1 + r, i - 1)) / (pow(1 + r, n) - 1) END AS principal,
           CASE WHEN r = 0 THEN 0
                ELSE r * amount * (pow(1 + r, n) - pow(1 + r, i - 1)) / (pow(1 + r, n) - 1) END AS interest
    FROM due
)
SELECT month, currencyType, count(*) AS instalments, sum(principal) AS principal_due,
       sum(interest) AS interest_due
FROM parts
GROUP BY 1, 2
