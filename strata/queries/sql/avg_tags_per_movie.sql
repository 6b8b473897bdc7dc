WITH pairs AS (SELECT movieId, userId, count(tag) AS cnt FROM tags GROUP BY 1, 2)
SELECT movieId AS movie_id,
       CAST((200 * CAST(sum(cnt) AS BIGINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
           AS avg_tags_per_movie
FROM pairs
GROUP BY 1
ORDER BY 1
