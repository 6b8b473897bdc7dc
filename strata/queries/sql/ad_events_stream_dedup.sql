SELECT DISTINCT campaign_id, event_time, os_type, place_id, user_id, event_type, bid_price,
       received_at
FROM ad_events
