-- Half-up rounding of the exact mean s/c to 2 places: floor((200 s + c) / (2 c)) / 100.
WITH stats AS (
    SELECT movieId, count(userId) AS n, sum(rating) AS s, count(rating) AS c
    FROM ratings
    GROUP BY movieId
)
SELECT s.movieId AS movie_id, m.title,
       CASE WHEN c > 0 THEN CAST((CAST(round(200 * s) AS BIGINT) + c) // (2 * c) AS DOUBLE) / 100 END
           AS avg_rating
FROM stats s JOIN movies m ON m.movieId = s.movieId
WHERE n > 30
ORDER BY avg_rating DESC NULLS LAST, movie_id
