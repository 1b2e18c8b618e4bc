-- Agencies with their count of active current properties.
WITH p AS (
    SELECT * FROM raw_properties QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
), c AS (SELECT agency_uid, COUNT(*) AS n FROM p WHERE is_active GROUP BY agency_uid)
SELECT a.uid AS agency_id, a.name AS agency_name, a.currency AS base_currency, c.n AS active_properties
FROM raw_agency a JOIN c ON c.agency_uid = a.uid
