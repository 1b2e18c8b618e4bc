-- Policy flags per property from its landed house rules.
WITH r AS (
    SELECT response_id, parent_key,
           json_transform(body, '{"propertyRules":[{"rule":"VARCHAR","channels":{"AIRBNB":"BOOLEAN","BOOKINGDOTCOM":"BOOLEAN","GOOGLE":"BOOLEAN"}}]}').propertyRules AS rules
    FROM api_responses WHERE endpoint = 'property_rules' AND status = 200 AND body IS NOT NULL
), items AS (
    SELECT response_id, parent_key, unnest(rules) AS it, generate_subscripts(rules, 1) AS pos FROM r
), cur AS (
    SELECT parent_key AS property_id, it.rule AS rule, it.channels.AIRBNB AS a, it.channels.BOOKINGDOTCOM AS b,
           it.channels.GOOGLE AS g
    FROM items
    QUALIFY row_number() OVER (PARTITION BY parent_key, it.rule ORDER BY response_id DESC, pos DESC) = 1
)
SELECT property_id,
       bool_or(rule = 'ALLOWS_SMOKING') AS is_smoking_allowed, bool_or(rule = 'ALLOWS_PETS') AS is_pet_friendly,
       bool_or(rule = 'IS_EVENT_FRIENDLY') AS is_event_friendly, bool_or(rule = 'IS_FAMILY_FRIENDLY') AS is_family_friendly,
       NOT bool_or(rule = 'CHILDREN_NOT_ALLOWED') AS is_children_friendly,
       NOT bool_or(rule = 'INFANT_NOT_ALLOWED') AS is_infant_friendly,
       count(*) FILTER (WHERE a) AS airbnb_rules, count(*) FILTER (WHERE b) AS booking_com_rules,
       count(*) FILTER (WHERE g) AS google_rules,
       bool_and(COALESCE(a, false) = COALESCE(b, false)) AS is_channel_consistent
FROM cur WHERE a IS NOT NULL OR b IS NOT NULL OR g IS NOT NULL
GROUP BY property_id
