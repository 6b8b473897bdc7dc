WITH folded AS (
    SELECT lower(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS tag, userId, movieId
    FROM tags WHERE tag IS NOT NULL
)
SELECT tag, count(*) AS uses, count(DISTINCT userId) AS users, count(DISTINCT movieId) AS movies
FROM folded
WHERE tag <> ''
GROUP BY 1
