-- Occupancy per property and month over the current calendar days.
WITH cur AS (
    SELECT * FROM raw_property_calendar
    QUALIFY row_number() OVER (PARTITION BY property_uid, date ORDER BY _load_id DESC) = 1
), c AS (
    SELECT property_uid AS property_id, TRY_CAST(date AS DATE) AS d, pricing__value AS price,
           availability__unavailable AS u, availability__unavailability_reason AS r
    FROM cur
)
SELECT property_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, COUNT(*) AS days,
       COUNT(*) FILTER (WHERE r = 'BOOKING') AS booked_days, COUNT(*) FILTER (WHERE r = 'BLOCK') AS blocked_days,
       COUNT(*) FILTER (WHERE NOT u) AS available_days,
       CAST(AVG(price) FILTER (WHERE NOT u) AS DOUBLE) AS avg_open_price,
       CASE WHEN COUNT(*) - COUNT(*) FILTER (WHERE r = 'BLOCK') > 0
            THEN CAST(round(CAST(COUNT(*) FILTER (WHERE r = 'BOOKING') AS DECIMAL(38,10))
                            / (COUNT(*) - COUNT(*) FILTER (WHERE r = 'BLOCK')), 4) AS DOUBLE) END AS occupancy
FROM c GROUP BY ALL
