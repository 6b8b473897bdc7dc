WITH given AS (
    SELECT DISTINCT movieId, lower(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS tag, userId
    FROM tags WHERE tag IS NOT NULL
),
users AS (
    SELECT movieId, tag, count(DISTINCT userId) AS users FROM given WHERE tag <> '' GROUP BY 1, 2
)
SELECT movieId, tag, users,
       users * ln((SELECT count(DISTINCT movieId) FROM users) / count(*) OVER (PARTITION BY tag)) AS relevance
FROM users
