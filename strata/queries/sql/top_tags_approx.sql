WITH folded AS (
    SELECT lower(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS tag
    FROM tags WHERE tag IS NOT NULL
),
counts AS (SELECT tag, count(*) AS est_uses FROM folded WHERE tag <> '' GROUP BY 1)
SELECT tag, est_uses FROM counts
WHERE est_uses >= 0.01 * (SELECT sum(est_uses) FROM counts)
