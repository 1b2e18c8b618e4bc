-- Owner bridge per property from its latest status-200 response.
WITH r AS (
    SELECT parent_key, response_id,
           json_transform(body, '{"propertyOwner":{"owner":{"uid":"VARCHAR"},"copyOwnerWhenBookingConfirmed":"BOOLEAN","collectAndRemitTaxes":"BOOLEAN","ownerNotes":"VARCHAR"}}').propertyOwner AS o
    FROM api_responses WHERE endpoint = 'property_owner' AND status = 200 AND body IS NOT NULL
)
SELECT parent_key AS property_id, o.owner.uid AS owner_id,
       o.copyOwnerWhenBookingConfirmed AS copy_owner_when_booking_confirmed,
       o.collectAndRemitTaxes AS collect_and_remit_taxes, o.ownerNotes AS owner_notes
FROM r WHERE o IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parent_key ORDER BY response_id DESC) = 1
