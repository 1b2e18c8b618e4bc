-- Cleansed guest phone per current lead.
WITH cur AS (
    SELECT * FROM raw_leads QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
), p AS (
    SELECT uid, regexp_replace(json_extract_string(guest_information, '$.phoneNumber'), '^\s+|\s+$', '', 'g') AS s FROM cur
)
SELECT uid,
       CASE WHEN s IS NULL OR s = '' OR regexp_matches(s, '[A-Za-z]') THEN NULL
            WHEN starts_with(s, '+2020') THEN '+20' || substr(s, 6)
            WHEN length(s) < 8 THEN NULL
            ELSE '+' || regexp_replace(s, '[^0-9]', '', 'g') END AS phone
FROM p
