-- Current listings with nested objects flattened.
WITH p AS (
    SELECT * FROM raw_properties QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
)
SELECT uid AS property_id, agency_uid AS agency_id, name AS property_name, property_type, is_active, bedrooms,
       CAST(bathrooms AS DECIMAL(24,9)) AS bathrooms,
       json_transform(address, '{"city":"VARCHAR"}').city AS city,
       json_transform(address, '{"countryCode":"VARCHAR"}').countryCode AS country_code,
       json_transform(address, '{"latitude":"DECIMAL(24,9)"}').latitude AS latitude,
       json_transform(availability, '{"baseGuests":"BIGINT"}').baseGuests AS base_guests,
       json_transform(pricing, '{"currency":"VARCHAR"}').currency AS currency,
       json_transform(pricing, '{"dailyRate":"DECIMAL(24,9)"}').dailyRate AS daily_rate,
       json_transform(pricing, '{"cleaningFee":"DECIMAL(24,9)"}').cleaningFee AS cleaning_fee,
       json_transform(booking_dot_com_data, '{"active":"BOOLEAN"}').active AS booking_active,
       json_transform(airbnb_data, '{"airbnbId":"VARCHAR"}').airbnbId AS airbnb_id,
       TIMESTAMP '2026-07-01 00:00:00' AS updated_at_utc
FROM p
