WITH monthly AS (
    SELECT movieId AS movie_id,
           CAST(date_trunc('month', CAST(epoch_ms(timestamp * 1000) AS DATE)) AS DATE) AS month,
           count(*) AS n, avg(rating) AS mean_rating
    FROM ratings WHERE rating IS NOT NULL
    GROUP BY 1, 2
)
SELECT movie_id, month, n, mean_rating,
       mean_rating - lag(mean_rating) OVER (PARTITION BY movie_id ORDER BY month) AS change
FROM monthly
