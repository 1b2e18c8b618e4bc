-- Threads per (thread, lead) from landed messages, with the thread's email.
WITH m AS (
    SELECT thread_uid, lead_uid, uid,
           CASE WHEN regexp_matches(created_utc_date_time,
                    '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$')
                THEN TRY_CAST(created_utc_date_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
           regexp_extract(json_extract_string(content, '$.text'), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AS e
    FROM raw_messages WHERE thread_uid IS NOT NULL
), em AS (
    SELECT thread_uid, arg_max(e, (ts IS NOT NULL, coalesce(ts, TIMESTAMP '0001-01-01 00:00:00'), uid, e)) AS email
    FROM m WHERE e <> '' GROUP BY thread_uid
), g AS (
    SELECT thread_uid, lead_uid, MIN(ts) AS created_at, MAX(ts) AS last_updated_at, COUNT(DISTINCT uid) AS message_count
    FROM m WHERE lead_uid IS NOT NULL GROUP BY thread_uid, lead_uid
)
SELECT g.thread_uid AS thread_id, g.lead_uid AS lead_id, em.email, created_at, last_updated_at, message_count
FROM g LEFT JOIN em USING (thread_uid)
