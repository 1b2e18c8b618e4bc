-- The promo codes redeemed on the most orders.
WITH r AS (
    SELECT response_id, unnest(json_transform(body, '{"promoCodes":[{"uid":"VARCHAR","code":"VARCHAR","status":"VARCHAR"}]}').promoCodes) AS p,
           generate_subscripts(json_transform(body, '{"promoCodes":["JSON"]}').promoCodes, 1) AS pos
    FROM api_responses WHERE endpoint = 'promo_codes' AND status = 200 AND body IS NOT NULL
), codes AS (
    SELECT p.uid AS uid, p.code AS code, p.status AS status FROM r
    QUALIFY row_number() OVER (PARTITION BY p.uid ORDER BY response_id DESC, pos DESC) = 1
)
SELECT promo_code_uid AS promo_code_id, code, status, count(DISTINCT order_uid) AS orders
FROM raw_promo_redemptions JOIN codes ON uid = promo_code_uid
GROUP BY ALL ORDER BY orders DESC, promo_code_id LIMIT 20
