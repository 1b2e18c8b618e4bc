-- Rows per raw table; owners are never landed here.
SELECT 'raw_leads' AS table_name, COUNT(*) AS rows FROM raw_leads
UNION ALL SELECT 'raw_orders', COUNT(*) FROM raw_orders
UNION ALL SELECT 'raw_transactions', COUNT(*) FROM raw_transactions
UNION ALL SELECT 'raw_messages', COUNT(*) FROM raw_messages
UNION ALL SELECT 'raw_properties', COUNT(*) FROM raw_properties
UNION ALL SELECT 'raw_property_calendar', COUNT(*) FROM raw_property_calendar
UNION ALL SELECT 'raw_property_reviews_airbnb', COUNT(*) FROM raw_property_reviews_airbnb
UNION ALL SELECT 'raw_agency', COUNT(*) FROM raw_agency
UNION ALL SELECT 'raw_owners', 0
