WITH genre AS (SELECT movieId, unnest(string_split(genres, '|')) AS genres FROM movies),
yearly AS (
    SELECT g.genres, CAST(year(epoch_ms(r.timestamp * 1000)) AS INTEGER) AS year,
           count(*) AS n, avg(r.rating) AS avg_rating
    FROM ratings r JOIN genre g ON r.movieId = g.movieId
    WHERE r.rating IS NOT NULL
    GROUP BY 1, 2
)
SELECT genres, year, n, avg_rating,
       avg_rating - lag(avg_rating) OVER (PARTITION BY genres ORDER BY year) AS change
FROM yearly
