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
daily AS (
    SELECT campaign_id, CAST(event_time AS DATE) AS event_date,
           count(*) FILTER (WHERE event_type = 'impression') AS impressions,
           count(*) FILTER (WHERE event_type = 'click') AS clicks,
           count(*) FILTER (WHERE event_type = 'conversion') AS conversions
    FROM (SELECT DISTINCT * FROM ev)
    GROUP BY 1, 2
)
SELECT campaign_id, event_date, impressions, clicks, conversions,
       CASE WHEN impressions > 0 THEN clicks / impressions END AS click_rate,
       CASE WHEN clicks > 0 THEN conversions / clicks END AS conversion_rate
FROM daily
