-- Amenity flags per current property from its latest amenity rows.
WITH p AS (
    SELECT DISTINCT uid AS property_id FROM raw_properties
), a AS (
    SELECT parent_key, unnest(json_transform(body, '{"amenities":[{"uid":"VARCHAR","amenity":"VARCHAR"}]}').amenities) AS it,
           response_id
    FROM api_responses WHERE endpoint = 'property_amenities' AND status = 200 AND body IS NOT NULL
), codes AS (SELECT DISTINCT parent_key AS property_id, it.amenity AS amenity FROM a)
SELECT p.property_id,
       COALESCE(bool_or(amenity IN ('HAS_INTERNET_WIFI', 'HAS_PAID_WIFI')), false) AS has_wifi,
       COALESCE(bool_or(amenity IN ('HAS_POOL', 'HAS_HEATED_POOL', 'HAS_INDOOR_POOL', 'HAS_COMMUNAL_POOL')), false) AS has_pool,
       COALESCE(bool_or(amenity = 'HAS_KITCHEN'), false) AS has_kitchen,
       COALESCE(bool_or(amenity = 'HAS_AIR_CONDITIONING'), false) AS has_air_conditioning,
       COALESCE(bool_or(amenity IN ('HAS_FREE_PARKING', 'HAS_FREE_STREET_PARKING')), false) AS has_free_parking,
       COALESCE(bool_or(amenity IN ('HAS_JACUZZI', 'HAS_HOT_TUB')), false) AS has_hot_tub,
       COALESCE(bool_or(amenity = 'HAS_WASHER'), false) AS has_washer,
       COALESCE(bool_or(amenity IN ('HAS_SMOKE_DETECTOR', 'HAS_FIRE_EXTINGUISHER')), false) AS has_safety
FROM p LEFT JOIN codes USING (property_id) GROUP BY p.property_id
