-- Listing versions opened when any landed value changes between loads.
WITH r AS (SELECT DISTINCT * FROM raw_properties),
w AS (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY _load_id) AS rn,
           lag(struct_pack(agency_uid, name, property_type, listing_type, room_type, business_type, is_active,
                           bedrooms, beds, bathrooms, number_of_floors, picture_link, updated_utc_date_time,
                           area, address, availability, pricing, booking_dot_com_data, hvmi_data, airbnb_data))
               OVER (PARTITION BY uid ORDER BY _load_id) AS prev,
           struct_pack(agency_uid, name, property_type, listing_type, room_type, business_type, is_active,
                       bedrooms, beds, bathrooms, number_of_floors, picture_link, updated_utc_date_time,
                       area, address, availability, pricing, booking_dot_com_data, hvmi_data, airbnb_data) AS cur
    FROM r
), o AS (SELECT * FROM w WHERE rn = 1 OR cur IS DISTINCT FROM prev)
SELECT uid AS property_id, name, is_active,
       (to_timestamp(CAST(split_part(_load_id, '.', 1) AS BIGINT)) AT TIME ZONE 'UTC') AS valid_from,
       lead((to_timestamp(CAST(split_part(_load_id, '.', 1) AS BIGINT)) AT TIME ZONE 'UTC')) OVER (PARTITION BY uid ORDER BY _load_id) AS valid_to
FROM o
