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
e AS (SELECT user_id, event_time, campaign_id FROM ev
      WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
flagged AS (
    SELECT *,
           CASE WHEN lag(event_time) OVER w IS NULL
                  OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000
                THEN 1 ELSE 0 END AS s
    FROM e
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
),
numbered AS (
    SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY event_time) AS sid FROM flagged
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events, count(DISTINCT campaign_id) AS campaigns
FROM numbered
GROUP BY user_id, sid
