SELECT m.movieId AS movie_id, m.title
FROM movies m
WHERE EXISTS (SELECT 1 FROM tags t WHERE t.movieId = m.movieId)
  AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movieId = m.movieId)
ORDER BY movie_id
