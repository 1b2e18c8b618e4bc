-- Promo codes from the landed lists, latest response per code.
WITH r AS (
    SELECT response_id, unnest(json_transform(body, '{"promoCodes":[{"uid":"VARCHAR","propertyUid":"VARCHAR","agencyUid":"VARCHAR","code":"VARCHAR","type":"VARCHAR","value":"DECIMAL(24,9)","status":"VARCHAR","singleUsage":"BOOLEAN","validFromUtcDateTime":"VARCHAR","validToUtcDateTime":"VARCHAR","expirationUtcDateTime":"VARCHAR"}]}').promoCodes) AS p,
           generate_subscripts(json_transform(body, '{"promoCodes":["JSON"]}').promoCodes, 1) AS pos
    FROM api_responses WHERE endpoint = 'promo_codes' AND status = 200 AND body IS NOT NULL
), cur AS (
    SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY p.uid ORDER BY response_id DESC, pos DESC) = 1
)
SELECT p.uid AS promo_code_id, COALESCE(p.propertyUid, 'All') AS property_id, p.agencyUid AS agency_id,
       p.code, p.type, p.value, p.status, p.singleUsage AS is_single_use,
       CASE WHEN regexp_matches(p.validFromUtcDateTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$') THEN TRY_CAST(p.validFromUtcDateTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS valid_from,
       CASE WHEN regexp_matches(p.validToUtcDateTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$') THEN TRY_CAST(p.validToUtcDateTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS valid_to,
       CASE WHEN regexp_matches(p.expirationUtcDateTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$') THEN TRY_CAST(p.expirationUtcDateTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS expires_at
FROM cur
