-- Staged message counts per (thread, lead) for threads whose latest record has an UNREAD participant.
WITH t AS (
    SELECT response_id,
           unnest(json_transform(body, '{"threads":[{"uid":"VARCHAR","lastUpdateDate":"VARCHAR","participantsReadStatuses":[{"status":"VARCHAR"}]}]}').threads) AS r,
           generate_subscripts(json_transform(body, '{"threads":["JSON"]}').threads, 1) AS pos
    FROM api_responses WHERE endpoint = 'threads' AND status = 200 AND body IS NOT NULL
), latest AS (
    SELECT r.uid AS thread_id, r.participantsReadStatuses AS s FROM t
    QUALIFY row_number() OVER (
        PARTITION BY r.uid
        ORDER BY CASE WHEN regexp_matches(r.lastUpdateDate, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$')
                      THEN TRY_CAST(r.lastUpdateDate AS TIMESTAMPTZ) END DESC NULLS LAST, response_id DESC, pos DESC) = 1
), unread AS (
    SELECT thread_id FROM latest WHERE len(list_filter(s, lambda x: x.status = 'UNREAD')) > 0
), d AS (
    SELECT DISTINCT uid, thread_uid, lead_uid, created_utc_date_time, sender_type, json_extract_string(content, '$.text') AS text
    FROM raw_messages
)
SELECT thread_uid AS thread_id, lead_uid AS lead_id, COUNT(*) AS messages
FROM d WHERE thread_uid IN (SELECT thread_id FROM unread)
GROUP BY thread_uid, lead_uid
