-- Channel links per (property, channel), last element of the latest response.
WITH r AS (
    SELECT parent_key, response_id,
           unnest(json_transform(body, '{"channelLinks":[{"channel":"VARCHAR","url":"VARCHAR"}]}').channelLinks) AS l,
           generate_subscripts(json_transform(body, '{"channelLinks":["JSON"]}').channelLinks, 1) AS pos
    FROM api_responses WHERE endpoint = 'property_channel_links' AND status = 200 AND body IS NOT NULL
)
SELECT parent_key AS property_id, l.channel, NULLIF(l.url, '') AS url, TIMESTAMP '2026-07-01 00:00:00' AS updated_at_utc
FROM r QUALIFY row_number() OVER (PARTITION BY parent_key, l.channel ORDER BY response_id DESC, pos DESC) = 1
