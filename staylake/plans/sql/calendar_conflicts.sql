-- Nights on which bookings and calendar disagree.
WITH leads AS (
    SELECT * FROM raw_leads QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
), stays AS (
    SELECT property_uid AS property_id,
           CASE WHEN regexp_matches(check_in_local_date_time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$')
                THEN CAST(TRY_CAST(check_in_local_date_time AS TIMESTAMP) AS DATE) END AS a,
           CASE WHEN regexp_matches(check_out_local_date_time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$')
                THEN CAST(TRY_CAST(check_out_local_date_time AS TIMESTAMP) AS DATE) END AS b
    FROM leads WHERE status = 'BOOKED'
), booked AS (
    SELECT property_id, CAST(unnest(generate_series(a, b - 1, INTERVAL 1 DAY)) AS DATE) AS date FROM stays WHERE b > a
), counts AS (
    SELECT property_id, date, count(*) AS n FROM booked GROUP BY ALL
), days AS (
    SELECT property_uid AS property_id, TRY_CAST(date AS DATE) AS date, availability__unavailable AS u,
           availability__unavailability_reason AS r
    FROM raw_property_calendar QUALIFY row_number() OVER (PARTITION BY property_uid, date ORDER BY _load_id DESC) = 1
), flags AS (
    SELECT property_id, date, COALESCE(n, 0) AS booked_leads, COALESCE(n, 0) >= 2 AS double_booked,
           COALESCE(n, 0) >= 1 AND COALESCE(u = false, false) AS open_for_sale,
           COALESCE(n, 0) = 0 AND COALESCE(r = 'BOOKING', false) AS booking_missing
    FROM counts FULL JOIN days USING (property_id, date)
)
SELECT * FROM flags WHERE double_booked OR open_for_sale OR booking_missing
