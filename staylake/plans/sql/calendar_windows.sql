-- Fetch window per property from its calendar sync date.
WITH k AS (SELECT DISTINCT uid AS property_uid FROM raw_properties),
s AS (SELECT property_uid, last_synced FROM sync_state WHERE feed = 'calendar')
SELECT k.property_uid,
       CASE WHEN last_synced = '2026-07-01' THEN 'skip'
            WHEN last_synced IS NOT NULL AND last_synced <> '' THEN 'incremental' ELSE 'backfill' END AS action,
       CASE WHEN last_synced = '2026-07-01' THEN NULL
            WHEN last_synced IS NOT NULL AND last_synced <> '' THEN last_synced ELSE '2026-04-01' END AS window_start,
       CASE WHEN last_synced = '2026-07-01' THEN NULL
            WHEN last_synced IS NOT NULL AND last_synced <> '' THEN '2026-07-01' ELSE '2026-09-27' END AS window_end
FROM k LEFT JOIN s USING (property_uid)
