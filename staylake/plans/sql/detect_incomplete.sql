-- Current leads whose assignee is an object without an id.
SELECT uid,
       COALESCE(json_type(TRY_CAST(assignee AS JSON)) = 'OBJECT'
                AND json_extract_string(assignee, '$.uid') IS NULL, false) AS incomplete
FROM raw_leads QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
