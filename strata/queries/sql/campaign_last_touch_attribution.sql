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
conversions AS (
    SELECT campaign_id, user_id, event_time AS conversion_time FROM ev
    WHERE event_type = 'conversion'
),
clicks AS (
    SELECT campaign_id, user_id, event_time AS click_time FROM ev
    WHERE event_type = 'click' AND event_time IS NOT NULL
)
SELECT c.campaign_id, c.user_id, c.conversion_time,
       (SELECT max(k.click_time) FROM clicks k
        WHERE k.campaign_id = c.campaign_id AND k.user_id = c.user_id
          AND k.click_time <= c.conversion_time
          AND k.click_time >= c.conversion_time - INTERVAL 7 DAY) AS click_time,
       (SELECT max(k.click_time) FROM clicks k
        WHERE k.campaign_id = c.campaign_id AND k.user_id = c.user_id
          AND k.click_time <= c.conversion_time
          AND k.click_time >= c.conversion_time - INTERVAL 7 DAY) IS NOT NULL AS attributed
FROM conversions c
