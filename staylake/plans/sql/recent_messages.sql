-- The 100 latest de-duplicated messages.
WITH d AS (
    SELECT DISTINCT uid, thread_uid, lead_uid, created_utc_date_time, sender_type, json_extract_string(content, '$.text') AS text
    FROM raw_messages
), m AS (
    SELECT uid AS message_id, thread_uid AS thread_id, lead_uid AS lead_id, sender_type,
           CASE WHEN regexp_matches(created_utc_date_time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$')
                THEN TRY_CAST(created_utc_date_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS created_at
    FROM d
)
SELECT * FROM m WHERE created_at IS NOT NULL
ORDER BY created_at DESC, message_id ASC NULLS FIRST, thread_id ASC NULLS FIRST, lead_id ASC NULLS FIRST
LIMIT 100
