-- Ledger size and leads it does not cover.
SELECT (SELECT COUNT(DISTINCT uid) FROM raw_leads) AS lead_count,
       (SELECT COUNT(DISTINCT uid) FROM enrichment_ledger WHERE endpoint = 'lead_detail') AS ledger_size,
       (SELECT COUNT(DISTINCT uid) FROM raw_leads)
         - (SELECT COUNT(DISTINCT uid) FROM enrichment_ledger WHERE endpoint = 'lead_detail') AS not_enriched
