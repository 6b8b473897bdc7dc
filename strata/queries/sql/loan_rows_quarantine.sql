WITH tagged AS (
    SELECT date, customerId, paymentPeriod, loanAmount, currencyType, evaluationChannel, interest_rate, source_file,
       timezone('UTC', file_time) AS file_time,
           CASE WHEN date IS NOT NULL AND (CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END) IS NULL THEN 'bad_date'
                WHEN customerId IS NULL THEN 'missing_customer'
                WHEN loanAmount IS NULL OR loanAmount < 0 THEN 'bad_amount' END AS reason
    FROM loan_txns
)
SELECT * FROM tagged WHERE reason IS NOT NULL
