WITH genre AS (SELECT movieId, unnest(string_split(genres, '|')) AS genres FROM movies),
counts AS (
    SELECT g.genres, r.rating, count(*) AS count
    FROM ratings r JOIN genre g ON r.movieId = g.movieId
    WHERE r.rating IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY genres ORDER BY count DESC, rating DESC) AS rn,
           sum(count) OVER (PARTITION BY genres) AS total
    FROM counts
)
SELECT genres, rating, count, count / total AS share FROM ranked WHERE rn = 1
