-- Daily pricing fact from the current calendar row per property and date.
WITH cur AS (
    SELECT * FROM raw_property_calendar
    QUALIFY row_number() OVER (PARTITION BY property_uid, date ORDER BY _load_id DESC) = 1
), c AS (
    SELECT property_uid AS property_id,
           CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(date AS DATE) END AS d,
           CAST(pricing__value AS DECIMAL(24,9)) AS price,
           availability__unavailable AS u, availability__unavailability_reason AS r
    FROM cur
)
SELECT property_id, d AS date, price, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend, NOT u AS is_available,
       coalesce(r = 'BOOKING', false) AS is_booked, coalesce(r = 'BLOCK', false) AS is_blocked,
       coalesce(r = 'INQUIRY', false) AS is_inquiry
FROM c
