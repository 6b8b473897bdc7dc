SELECT movieId, count(*) AS rows, count(rating) AS n_rated, avg(rating) AS mean_rating
FROM ratings
GROUP BY 1
