WITH genre AS (SELECT movieId, unnest(string_split(genres, '|')) AS genres FROM movies)
SELECT g.genres, r.rating, count(*) AS count
FROM ratings r JOIN genre g ON r.movieId = g.movieId
GROUP BY 1, 2
ORDER BY count DESC
