WITH genre AS (SELECT movieId, unnest(string_split(genres, '|')) AS genres FROM movies)
SELECT g.genres, t.tag, count(*) AS count
FROM tags t JOIN genre g ON t.movieId = g.movieId
GROUP BY 1, 2
ORDER BY count DESC
