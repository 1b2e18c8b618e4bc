-- Channel settings per property: latest status-200 response that has a hotel id.
WITH s AS (
    SELECT parent_key, response_id,
           json_transform(body, '{"hotelId":"VARCHAR","roomId":"VARCHAR","roomType":"VARCHAR","roomName":"VARCHAR","bookingType":"VARCHAR","cancellationPolicyCode":"VARCHAR","primaryContactUid":"VARCHAR","primaryCheckInMethod":{"type":"VARCHAR","brandName":"VARCHAR"},"alternativeCheckInMethod":{"type":"VARCHAR","when":"VARCHAR","how":"VARCHAR"}}') AS b
    FROM api_responses WHERE endpoint = 'booking_settings' AND status = 200 AND body IS NOT NULL
)
SELECT parent_key AS property_id, b.hotelId AS hotel_id, b.roomId AS room_id, b.roomType AS room_type,
       b.roomName AS room_name, b.bookingType AS booking_type, b.cancellationPolicyCode AS cancellation_policy_code,
       b.primaryContactUid AS primary_contact_id, b.primaryCheckInMethod.type AS primary_check_in_type,
       b.primaryCheckInMethod.brandName AS primary_check_in_brand,
       b.alternativeCheckInMethod.type AS alternative_check_in_type,
       b.alternativeCheckInMethod."when" AS alternative_check_in_when,
       b.alternativeCheckInMethod.how AS alternative_check_in_how
FROM s WHERE b.hotelId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parent_key ORDER BY response_id DESC) = 1
