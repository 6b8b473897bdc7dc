WITH audience AS (
    SELECT DISTINCT campaign_id, TRY_CAST(trim(user_id) AS BIGINT) AS user_id
    FROM ad_events WHERE regexp_full_match(trim(user_id), '[+-]?[0-9]+')
),
sizes AS (
    SELECT campaign_id, count(*) AS users FROM audience WHERE user_id IS NOT NULL GROUP BY 1
),
shared AS (
    SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS common_users
    FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.campaign_id < b.campaign_id
    GROUP BY 1, 2
)
SELECT campaign_a, campaign_b, a.users AS users_a, b.users AS users_b, common_users,
       common_users / (a.users + b.users - common_users) AS overlap
FROM shared
JOIN sizes a ON a.campaign_id = campaign_a
JOIN sizes b ON b.campaign_id = campaign_b
