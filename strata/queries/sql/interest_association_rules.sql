WITH held AS (
    SELECT DISTINCT * FROM (
        SELECT try_cast(trim(user_id) AS BIGINT) AS u, lower(trim(unnest(category))) AS i FROM user_profiles
        WHERE regexp_full_match(trim(user_id), '[+-]?[0-9]+'))
    WHERE u IS NOT NULL AND i <> ''
),
everyone AS (SELECT count(DISTINCT u) AS n FROM held),
ones AS (SELECT i, count(*) AS users FROM held GROUP BY 1),
pairs AS (SELECT a.i AS a, b.i AS b, count(*) AS users
          FROM held a JOIN held b ON a.u = b.u AND a.i <> b.i GROUP BY 1, 2),
triples AS (SELECT a.i AS a, b.i AS b, c.i AS c, count(*) AS users
            FROM held a JOIN held b ON a.u = b.u AND a.i < b.i
            JOIN held c ON a.u = c.u AND c.i NOT IN (a.i, b.i) GROUP BY 1, 2, 3),
rules AS (
    SELECT a AS if_interest, NULL AS and_interest, b AS then_interest, p.users, o.users AS given
    FROM pairs p JOIN ones o ON o.i = a
    UNION ALL
    SELECT t.a, t.b, c, t.users, p.users FROM triples t JOIN pairs p ON p.a = t.a AND p.b = t.b
)
SELECT if_interest, and_interest, then_interest, rules.users, rules.users / given AS confidence,
       (rules.users / given) / (ones.users / n) AS lift
FROM rules JOIN ones ON then_interest = i, everyone
WHERE rules.users * 1000 >= n
