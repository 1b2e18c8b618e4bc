-- Properties not synced today, per review feed.
WITH k AS (SELECT DISTINCT uid AS property_uid FROM raw_properties),
f AS (SELECT * FROM (VALUES ('reviews_airbnb'), ('reviews_booking')) t(feed))
SELECT f.feed, k.property_uid FROM k CROSS JOIN f
WHERE NOT EXISTS (SELECT 1 FROM sync_state s WHERE s.feed = f.feed AND s.property_uid = k.property_uid
                  AND s.last_synced = '2026-07-01')
