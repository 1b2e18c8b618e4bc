-- Amenity rows per (amenity, property), last element of the latest response.
WITH r AS (
    SELECT parent_key, response_id,
           unnest(json_transform(body, '{"amenities":[{"uid":"VARCHAR","amenity":"VARCHAR","category":"VARCHAR","description":"VARCHAR"}]}').amenities) AS a,
           generate_subscripts(json_transform(body, '{"amenities":["JSON"]}').amenities, 1) AS pos
    FROM api_responses WHERE endpoint = 'property_amenities' AND status = 200 AND body IS NOT NULL
)
SELECT a.uid AS amenity_id, parent_key AS property_id, a.amenity, a.category, a.description,
       TIMESTAMP '2026-07-01 00:00:00' AS updated_at_utc
FROM r QUALIFY row_number() OVER (PARTITION BY a.uid, parent_key ORDER BY response_id DESC, pos DESC) = 1
