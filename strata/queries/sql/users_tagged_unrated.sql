SELECT DISTINCT t.userId AS user_id
FROM tags t
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movieId = t.movieId)
ORDER BY 1
