WITH genre AS (SELECT movieId, unnest(string_split(genres, '|')) AS genres FROM movies),
counts AS (
    SELECT g.genres, t.tag, count(*) AS count
    FROM tags t JOIN genre g ON t.movieId = g.movieId
    WHERE t.tag IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY genres ORDER BY count DESC, tag ASC) AS rn FROM counts
)
SELECT genres, tag, count FROM ranked WHERE rn = 1
