WITH dated AS (
    SELECT CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS day, currencyType, loanAmount FROM loan_txns
),
monthly AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month, currencyType,
           count(*) AS loan_count, sum(loanAmount) AS total_amount
    FROM dated WHERE day IS NOT NULL
    GROUP BY 1, 2
)
SELECT month, currencyType, loan_count, total_amount,
       sum(coalesce(total_amount, 0)) OVER (PARTITION BY currencyType ORDER BY month
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS running_total
FROM monthly
