SELECT m.movieId AS movie_id, m.title, r.rating, count(*) AS count
FROM ratings r JOIN movies m ON r.movieId = m.movieId
GROUP BY 1, 2, 3
ORDER BY count DESC
