WITH ev AS (
    SELECT bid_price, campaign_id,
           CASE WHEN regexp_full_match(event_time,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN timezone('UTC', TRY_CAST(event_time AS TIMESTAMPTZ)) END AS event_time,
           event_type, os_type, place_id, received_at,
           CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(user_id) AS BIGINT) END AS user_id
    FROM ad_events
),
pr AS (
    SELECT age_group, unnest(category) AS category_expl, country, gender,
           CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(user_id) AS BIGINT) END AS user_id
    FROM user_profiles
),
interests AS (
    SELECT DISTINCT user_id, category_expl AS interest FROM pr
    WHERE user_id IS NOT NULL AND category_expl IS NOT NULL
)
SELECT ev.campaign_id, CAST(ev.event_time AS DATE) AS event_date, i.interest, count(*) AS events
FROM ev JOIN interests i ON ev.user_id = i.user_id
GROUP BY 1, 2, 3
