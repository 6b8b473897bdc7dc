WITH versions AS (
    SELECT DISTINCT userId, movieId, rating, timestamp FROM ratings WHERE userId IS NOT NULL
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY userId, movieId
                              ORDER BY timestamp DESC, rating DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY userId, movieId) AS n_versions
    FROM versions
)
SELECT userId, movieId, rating, timestamp, n_versions FROM ranked WHERE rn = 1
