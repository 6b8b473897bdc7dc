SELECT CAST(year(epoch_ms(timestamp * 1000)) AS INTEGER) AS year, count(rating) AS no_of_ratings
FROM ratings
GROUP BY 1
