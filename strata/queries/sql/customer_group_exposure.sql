WITH RECURSIVE people AS (
    SELECT upper(trim(customerId)) AS id, lower(trim(email)) AS email,
           regexp_replace(phone, '[^0-9]', '', 'g') AS phone
    FROM bank_customers WHERE customerId IS NOT NULL
),
keys AS (
    SELECT DISTINCT id, 'e:' || email AS key FROM people WHERE contains(email, '@')
    UNION
    SELECT DISTINCT id, 'p:' || phone FROM people WHERE length(phone) >= 7
),
links AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM keys a JOIN keys b ON a.key = b.key),
reach(src, dst) AS (
    SELECT id, id FROM people
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
),
groups AS (SELECT src AS id, min(dst) AS group_id FROM reach GROUP BY 1),
lent AS (
    SELECT upper(trim(customerId)) AS id, currencyType, loanAmount AS amount, paymentPeriod AS n,
           interest_rate / 1200 AS r,
           CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS day
    FROM loan_txns
    WHERE loanAmount > 0 AND paymentPeriod >= 1 AND interest_rate >= 0
      AND isfinite(loanAmount) AND isfinite(interest_rate)
),
owing AS (
    SELECT *, (2024 - year(day)) * 12 + 12 - month(day) AS k FROM lent WHERE day < DATE '2025-01-01'
),
owed AS (
    SELECT id, currencyType, CASE WHEN r = 0 THEN amount * (n - k) / n
           ELSE amount * (pow(1 + r, n) - pow(1 + r, k)) / (pow(1 + r, n) - 1) END AS owed
    FROM owing WHERE k < n
)
SELECT coalesce(group_id, owed.id) AS group_id, currencyType, count(DISTINCT owed.id) AS customers,
       count(*) AS loans, sum(owed) AS exposure,
       sum(owed) / sum(sum(owed)) OVER (PARTITION BY currencyType) AS share
FROM owed LEFT JOIN groups ON owed.id = groups.id
GROUP BY 1, 2
