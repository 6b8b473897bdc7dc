SELECT date, customerId, monthly_salary, health_score, current_debt, category, source_file,
       timezone('UTC', file_time) AS file_time
FROM risk_drivers
WHERE health_score IS NULL
