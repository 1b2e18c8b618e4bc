-- Monthly statement of each owner for the nights sold in their properties.
WITH leads AS (
    SELECT * FROM raw_leads QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
), orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
), nights AS (
    SELECT l.property_uid AS property_id, o.currency,
           unnest(json_transform(o.rent, '{"rentBreakdowns":[{"date":"VARCHAR","amount":"DECIMAL(24,9)"}]}').rentBreakdowns) AS n
    FROM orders o JOIN leads l ON l.uid = o.lead_uid WHERE l.status = 'BOOKED'
), sold AS (
    SELECT property_id, currency, CAST(date_trunc('month', TRY_CAST(n.date AS DATE)) AS DATE) AS month,
           count(*) AS nights, CAST(SUM(COALESCE(n.amount, 0)) AS DECIMAL(24,9)) AS gross_rent
    FROM nights WHERE regexp_matches(n.date, '^\d{4}-\d{2}-\d{2}$') AND TRY_CAST(n.date AS DATE) IS NOT NULL
    GROUP BY ALL
), property_owners AS (
    SELECT parent_key AS property_id, json_extract_string(body, '$.propertyOwner.owner.uid') AS owner_id
    FROM api_responses WHERE endpoint = 'property_owner' AND status = 200 AND body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_key ORDER BY response_id DESC) = 1
), listed AS (
    SELECT response_id, unnest(json_transform(body, '{"owners":[{"uid":"VARCHAR","agencyCommissionRate":"DECIMAL(24,9)"}]}').owners) AS o,
           generate_subscripts(json_transform(body, '{"owners":["JSON"]}').owners, 1) AS pos
    FROM api_responses WHERE endpoint = 'owners' AND status = 200 AND body IS NOT NULL
), owners AS (
    SELECT o.uid AS owner_id, o.agencyCommissionRate AS rate FROM listed
    QUALIFY row_number() OVER (PARTITION BY o.uid ORDER BY response_id DESC, pos DESC) = 1
), charged AS (
    SELECT owner_id, property_id, month, currency, nights, gross_rent,
           CAST(round(CAST(gross_rent AS DECIMAL(18,4)) * CAST(rate AS DECIMAL(10,4)) * 0.01, 2) AS DECIMAL(24,9)) AS commission
    FROM sold JOIN property_owners USING (property_id) LEFT JOIN owners USING (owner_id) WHERE owner_id IS NOT NULL
)
SELECT *, CAST(gross_rent - commission AS DECIMAL(24,9)) AS payout FROM charged
