-- Repaired-id ledger plus this load's non-empty detail responses.
WITH before AS (SELECT DISTINCT endpoint, uid FROM enrichment_ledger),
new AS (
    SELECT DISTINCT 'lead_detail' AS endpoint, parent_key AS uid FROM api_responses
    WHERE endpoint = 'lead_detail' AND status = 200 AND body IS NOT NULL
)
SELECT endpoint, uid, false AS newly_added FROM before
UNION ALL
SELECT endpoint, uid, true FROM new WHERE NOT EXISTS (
    SELECT 1 FROM before b WHERE b.endpoint = new.endpoint AND b.uid IS NOT DISTINCT FROM new.uid)
