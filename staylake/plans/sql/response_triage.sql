-- Label per landed response and whether its run must stop.
WITH l AS (
    SELECT response_id, endpoint,
           CASE WHEN endpoint IN ('leads', 'lead_detail', 'orders', 'transactions', 'threads', 'messages') THEN 'hourly'
                WHEN endpoint IN ('employees', 'promo_codes') THEN 'biweekly' ELSE 'daily' END AS run,
           CASE WHEN status = 200 THEN 'ok'
                WHEN status = 429 THEN 'abort'
                WHEN endpoint IN ('lead_detail', 'orders', 'transactions', 'messages') AND status = 404 THEN 'empty'
                WHEN endpoint IN ('lead_detail', 'orders', 'transactions', 'messages') THEN 'skip'
                WHEN endpoint = 'calendar' AND status IS NULL THEN 'skip'
                WHEN endpoint = 'reviews_booking' AND status = 400 THEN 'empty'
                WHEN endpoint = 'reviews_booking' AND status IS NULL THEN 'skip'
                WHEN endpoint = 'booking_status' AND status = 400 THEN 'empty'
                ELSE 'abort' END AS label
    FROM api_responses
)
SELECT response_id, endpoint, run, label, bool_or(label = 'abort') OVER (PARTITION BY run) AS run_aborted FROM l
