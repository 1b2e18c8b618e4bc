-- Earliest load of each message version.
SELECT uid, thread_uid, lead_uid, created_utc_date_time, sender_type, MIN(_load_id) AS _load_id
FROM raw_messages
GROUP BY uid, thread_uid, lead_uid, created_utc_date_time, sender_type, json_extract_string(content, '$.text')
