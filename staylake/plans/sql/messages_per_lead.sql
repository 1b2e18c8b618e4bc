-- Message count per lead over de-duplicated messages.
SELECT lead_uid AS lead_id, COUNT(*) AS messages
FROM (SELECT DISTINCT uid, thread_uid, lead_uid, created_utc_date_time, sender_type,
             json_extract_string(content, '$.text') AS text FROM raw_messages)
WHERE lead_uid IS NOT NULL
GROUP BY lead_uid
ORDER BY messages DESC, lead_id
