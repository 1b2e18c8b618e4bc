-- Channel status per property from its latest status-200 response.
SELECT parent_key AS property_id, json_extract_string(body, '$.status') AS channel_status, _load_id AS load_id,
       TIMESTAMP '2026-07-01 00:00:00' AS updated_at_utc
FROM api_responses WHERE endpoint = 'booking_status' AND status = 200 AND body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parent_key ORDER BY response_id DESC) = 1
