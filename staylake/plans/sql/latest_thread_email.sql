-- Email in each thread's newest message that has one.
WITH m AS (
    SELECT thread_uid, uid,
           CASE WHEN regexp_matches(created_utc_date_time,
                    '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$')
                THEN TRY_CAST(created_utc_date_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
           regexp_extract(json_extract_string(content, '$.text'), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AS e
    FROM raw_messages WHERE thread_uid IS NOT NULL
)
SELECT thread_uid, arg_max(e, (ts IS NOT NULL, coalesce(ts, TIMESTAMP '0001-01-01 00:00:00'), uid, e)) AS email
FROM m WHERE e <> '' GROUP BY thread_uid
