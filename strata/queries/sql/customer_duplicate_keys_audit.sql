SELECT customerId, count(*) AS cnt
FROM bank_customers
GROUP BY 1
HAVING count(*) > 1
