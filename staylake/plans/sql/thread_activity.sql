-- Per thread over de-duplicated messages: count, last time and last sender.
WITH d AS (
    SELECT uid, thread_uid, lead_uid, created_utc_date_time, sender_type, json_extract_string(content, '$.text') AS text
    FROM raw_messages
    GROUP BY ALL
), m AS (
    SELECT *, CASE WHEN regexp_matches(created_utc_date_time,
                  '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$')
              THEN TRY_CAST(created_utc_date_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
    FROM d
)
SELECT thread_uid, COUNT(*) AS message_count, MAX(ts) AS last_message_at,
       arg_max_null(sender_type, (ts IS NOT NULL, coalesce(ts, TIMESTAMP '0001-01-01 00:00:00'), uid,
                                  lead_uid IS NOT NULL, coalesce(lead_uid, ''),
                                  sender_type IS NOT NULL, coalesce(sender_type, ''),
                                  text IS NOT NULL, coalesce(md5(text), ''))) AS last_sender
FROM m GROUP BY thread_uid
