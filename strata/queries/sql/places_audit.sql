WITH e AS (
    SELECT place_id, count(*) AS events FROM ad_events WHERE place_id IS NOT NULL GROUP BY 1
),
s AS (
    SELECT place_id, count(*) AS stores
    FROM (SELECT unnest(list_distinct(place_ids)) AS place_id FROM stores)
    WHERE place_id IS NOT NULL
    GROUP BY 1
)
SELECT coalesce(e.place_id, s.place_id) AS place_id, coalesce(e.events, 0) AS events,
       coalesce(s.stores, 0) AS stores
FROM e FULL OUTER JOIN s ON e.place_id = s.place_id
