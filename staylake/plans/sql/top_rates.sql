-- The 10 properties with the highest mean nightly price.
WITH cur AS (
    SELECT * FROM raw_property_calendar
    QUALIFY row_number() OVER (PARTITION BY property_uid, date ORDER BY _load_id DESC) = 1
)
SELECT property_uid AS property_id, CAST(AVG(pricing__value) AS DOUBLE) AS avg_price
FROM cur WHERE pricing__value IS NOT NULL
GROUP BY property_uid ORDER BY avg_price DESC, property_id LIMIT 10
