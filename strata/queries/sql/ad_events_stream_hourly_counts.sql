WITH ev AS (
    SELECT bid_price, campaign_id,
           CASE WHEN regexp_full_match(event_time,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN timezone('UTC', TRY_CAST(event_time AS TIMESTAMPTZ)) END AS event_time,
           event_type, os_type, place_id, received_at,
           CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(user_id) AS BIGINT) END AS user_id
    FROM ad_events
)
SELECT campaign_id, CAST(event_time AS DATE) AS event_date,
       CAST(hour(event_time) AS INTEGER) AS event_hour, os_type, count(*) AS count
FROM ev
GROUP BY 1, 2, 3, 4
