-- Half-up rounding of the exact mean s/c to 2 places: floor((200 s + c) / (2 c)) / 100.
WITH stats AS (
    SELECT movieId, count(userId) AS n, sum(rating) AS s, count(rating) AS c
    FROM ratings r
    WHERE NOT EXISTS (SELECT 1 FROM tags t WHERE t.movieId = r.movieId)
    GROUP BY movieId
)
SELECT movieId AS movie_id,
       CASE WHEN c > 0 THEN CAST((CAST(round(200 * s) AS BIGINT) + c) // (2 * c) AS DOUBLE) / 100 END
           AS avg_rating,
       n AS no_of_ratings
FROM stats
WHERE n > 30
ORDER BY avg_rating DESC NULLS LAST, no_of_ratings DESC, movie_id
LIMIT 10
