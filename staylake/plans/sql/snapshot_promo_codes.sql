-- Promo code history after one run on an empty history: one open version per code.
WITH r AS (
    SELECT response_id, unnest(json_transform(body, '{"promoCodes":[{"uid":"VARCHAR","value":"DECIMAL(24,9)","status":"VARCHAR","validToUtcDateTime":"VARCHAR"}]}').promoCodes) AS p,
           generate_subscripts(json_transform(body, '{"promoCodes":["JSON"]}').promoCodes, 1) AS pos
    FROM api_responses WHERE endpoint = 'promo_codes' AND status = 200 AND body IS NOT NULL
), cur AS (
    SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY p.uid ORDER BY response_id DESC, pos DESC) = 1
)
SELECT p.uid AS promo_code_id, p.status, p.value,
       CASE WHEN regexp_matches(p.validToUtcDateTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$')
            THEN TRY_CAST(p.validToUtcDateTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS valid_to_at,
       TIMESTAMP '2026-07-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM cur
