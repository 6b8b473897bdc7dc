WITH loans AS (
    SELECT upper(trim(customerId)) AS customer_id, evaluationChannel AS channel,
           CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS day
    FROM (SELECT DISTINCT * FROM loan_txns) WHERE trim(customerId) <> ''
)
SELECT a.customer_id, a.day AS loan_date, count(*) AS loans, count(DISTINCT b.channel) AS channels
FROM (SELECT DISTINCT customer_id, day FROM loans) a
JOIN loans b ON a.customer_id = b.customer_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY 1, 2 HAVING count(*) >= 3
