SELECT date, customerId, paymentPeriod, loanAmount, currencyType, evaluationChannel, interest_rate, source_file,
       timezone('UTC', file_time) AS file_time
FROM loan_txns l
WHERE NOT EXISTS (SELECT 1 FROM bank_customers c WHERE c.customerId = l.customerId)
