SELECT movieId, count(rating) AS n, median(rating) AS median, avg(rating) AS mean
FROM ratings
WHERE rating IS NOT NULL
GROUP BY 1
