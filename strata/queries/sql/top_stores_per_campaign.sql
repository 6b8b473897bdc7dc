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
st AS (SELECT store_name, unnest(place_ids) AS place_id FROM stores),
counts AS (
    SELECT ev.campaign_id, st.store_name, count(*) AS events
    FROM ev JOIN st ON ev.place_id = st.place_id
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY events DESC, store_name) AS rn
    FROM counts
)
SELECT campaign_id, CAST(rn AS INTEGER) AS rank, store_name, events FROM ranked WHERE rn <= 3
