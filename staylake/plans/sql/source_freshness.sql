-- Age of each raw table's latest load against its cadence limits.
WITH l AS (
    SELECT 'raw_leads' AS t, max(CAST(split_part(_load_id, '.', 1) AS BIGINT)) AS s, 2.0 AS w, 4.0 AS e FROM raw_leads
    UNION ALL SELECT 'raw_orders', max(CAST(split_part(_load_id, '.', 1) AS BIGINT)), 2.0, 4.0 FROM raw_orders
    UNION ALL SELECT 'raw_transactions', max(CAST(split_part(_load_id, '.', 1) AS BIGINT)), 2.0, 4.0 FROM raw_transactions
    UNION ALL SELECT 'raw_messages', max(CAST(split_part(_load_id, '.', 1) AS BIGINT)), 2.0, 4.0 FROM raw_messages
    UNION ALL SELECT 'raw_properties', max(CAST(split_part(_load_id, '.', 1) AS BIGINT)), 26.0, 50.0 FROM raw_properties
    UNION ALL SELECT 'raw_property_calendar', max(CAST(split_part(_load_id, '.', 1) AS BIGINT)), 26.0, 50.0 FROM raw_property_calendar
    UNION ALL SELECT 'raw_property_reviews_airbnb', max(CAST(split_part(_load_id, '.', 1) AS BIGINT)), 26.0, 50.0 FROM raw_property_reviews_airbnb
    UNION ALL SELECT 'raw_agency', max(CAST(split_part(_load_id, '.', 1) AS BIGINT)), 360.0, 480.0 FROM raw_agency
)
SELECT t AS table_name, to_timestamp(s) AT TIME ZONE 'UTC' AS last_loaded_at,
       CAST((epoch(TIMESTAMPTZ '2026-07-01 00:00:00+00') - s) / 3600.0 AS DOUBLE) AS age_hours,
       CASE WHEN (epoch(TIMESTAMPTZ '2026-07-01 00:00:00+00') - s) / 3600.0 > e THEN 'error'
            WHEN (epoch(TIMESTAMPTZ '2026-07-01 00:00:00+00') - s) / 3600.0 > w THEN 'warn' ELSE 'pass' END AS status
FROM l
