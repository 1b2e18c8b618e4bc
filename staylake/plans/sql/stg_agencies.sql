-- Agencies with renamed fields.
SELECT uid AS agency_id, name AS agency_name, agency_email_address AS agency_email, phone_number AS phone, website,
       currency AS base_currency, address1, city, state, zip_code, country_code
FROM raw_agency
