SELECT CAST(year(epoch_ms(timestamp * 1000)) AS INTEGER) AS year, rating, count(*) AS count
FROM ratings
GROUP BY 1, 2
