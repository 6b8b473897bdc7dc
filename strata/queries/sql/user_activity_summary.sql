WITH r AS (
    SELECT userId, count(*) AS n_ratings, count(DISTINCT movieId) AS n_rated_movies,
           avg(rating) AS mean_rating,
           min(CAST(epoch_ms(timestamp * 1000) AS DATE)) AS f,
           max(CAST(epoch_ms(timestamp * 1000) AS DATE)) AS l
    FROM ratings WHERE userId IS NOT NULL GROUP BY 1
),
t AS (
    SELECT userId, count(tag) AS n_tags,
           min(CAST(epoch_ms(timestamp * 1000) AS DATE)) AS f,
           max(CAST(epoch_ms(timestamp * 1000) AS DATE)) AS l
    FROM tags WHERE userId IS NOT NULL GROUP BY 1
)
SELECT coalesce(r.userId, t.userId) AS userId,
       coalesce(r.n_ratings, 0) AS n_ratings,
       coalesce(r.n_rated_movies, 0) AS n_rated_movies,
       r.mean_rating,
       coalesce(t.n_tags, 0) AS n_tags,
       CASE WHEN r.f IS NULL THEN t.f WHEN t.f IS NULL THEN r.f ELSE least(r.f, t.f) END AS first_day,
       CASE WHEN r.l IS NULL THEN t.l WHEN t.l IS NULL THEN r.l ELSE greatest(r.l, t.l) END AS last_day
FROM r FULL OUTER JOIN t ON r.userId = t.userId
