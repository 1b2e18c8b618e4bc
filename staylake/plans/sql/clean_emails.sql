-- Cleansed guest email per current lead.
WITH cur AS (
    SELECT * FROM raw_leads QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
), e AS (
    SELECT uid, lower(regexp_replace(json_extract_string(guest_information, '$.email'), '^\s+|\s+$', '', 'g')) AS s FROM cur
)
SELECT uid,
       CASE WHEN s IS NULL OR s = '' OR contains(s, 'vivarent') OR starts_with(s, 'test')
                 OR NOT regexp_full_match(s, '[a-z0-9._%+-]{2,}@[a-z0-9-]{2,}(\.[a-z0-9-]{2,})+') THEN NULL
            ELSE s END AS email
FROM e
