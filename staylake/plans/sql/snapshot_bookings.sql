-- Lead versions opened by a strictly newer source update time, in load order.
WITH r AS (
    SELECT DISTINCT uid, status, _load_id,
           CASE WHEN regexp_matches(json_extract_string(metadata, '$.updatedUtcDateTime'),
                    '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$')
                THEN TRY_CAST(json_extract_string(metadata, '$.updatedUtcDateTime') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
    FROM raw_leads
), w AS (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY _load_id) AS rn,
           max(ts) OVER (PARTITION BY uid ORDER BY _load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM r
), o AS (SELECT * FROM w WHERE rn = 1 OR ts > prev_max)
SELECT uid AS lead_id, status AS lead_status, ts AS updated_at, ts AS valid_from,
       lead(ts) OVER (PARTITION BY uid ORDER BY _load_id) AS valid_to
FROM o
