-- Sync state with successful fetches moved to the run date.
WITH ok AS (
    SELECT DISTINCT 'calendar' AS feed, parent_key AS property_uid FROM api_responses
    WHERE endpoint = 'calendar' AND status = 200 AND parent_key IS NOT NULL
    UNION
    SELECT DISTINCT 'reviews_booking', parent_key FROM api_responses
    WHERE endpoint = 'reviews_booking' AND status IN (200, 400) AND parent_key IS NOT NULL
)
SELECT COALESCE(s.feed, ok.feed) AS feed, COALESCE(s.property_uid, ok.property_uid) AS property_uid,
       CASE WHEN ok.feed IS NOT NULL THEN '2026-07-01' ELSE s.last_synced END AS last_synced
FROM sync_state s FULL OUTER JOIN ok ON s.feed = ok.feed AND s.property_uid = ok.property_uid
