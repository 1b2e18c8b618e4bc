-- Staff response minutes: AGENCY message right after a GUEST message in thread order
-- (time, uid, then lead, sender and the MD5 of the text, nulls first).
WITH d AS (
    SELECT uid, thread_uid, lead_uid, created_utc_date_time, sender_type, json_extract_string(content, '$.text') AS text
    FROM raw_messages
    GROUP BY ALL
), m AS (
    SELECT *, CASE WHEN regexp_matches(created_utc_date_time,
                  '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$')
              THEN TRY_CAST(created_utc_date_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
    FROM d
), p AS (
    SELECT *, lag(sender_type) OVER w AS prev_sender, lag(ts) OVER w AS prev_ts
    FROM m WINDOW w AS (PARTITION BY thread_uid ORDER BY ts ASC NULLS FIRST, uid ASC NULLS FIRST,
                        lead_uid ASC NULLS FIRST, sender_type ASC NULLS FIRST, md5(text) ASC NULLS FIRST)
), r AS (
    SELECT thread_uid, CAST(floor((epoch(ts) - epoch(prev_ts)) / 60) AS BIGINT) AS minutes
    FROM p WHERE sender_type = 'AGENCY' AND prev_sender = 'GUEST' AND ts IS NOT NULL AND prev_ts IS NOT NULL
)
SELECT thread_uid,
       CAST(round(CAST(SUM(minutes) AS DECIMAL(38,10)) / COUNT(*), 2) AS DOUBLE) AS avg_minutes,
       COUNT(*) AS responses
FROM r GROUP BY thread_uid
