-- Age of the latest response of each endpoint against the limits of its run.
WITH l AS (
    SELECT endpoint, max(fetched_at) AS t,
           CASE WHEN endpoint IN ('leads', 'lead_detail', 'orders', 'transactions', 'threads', 'messages') THEN 2
                WHEN endpoint IN ('employees', 'promo_codes') THEN 360 ELSE 26 END AS w,
           CASE WHEN endpoint IN ('leads', 'lead_detail', 'orders', 'transactions', 'threads', 'messages') THEN 4
                WHEN endpoint IN ('employees', 'promo_codes') THEN 480 ELSE 50 END AS e
    FROM api_responses GROUP BY endpoint
), a AS (
    SELECT *, (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(t)) / 3.6e9 AS age FROM l
)
SELECT endpoint, t AS last_response_at, CAST(age AS DOUBLE) AS age_hours,
       CASE WHEN age > e THEN 'error' WHEN age > w THEN 'warn' ELSE 'pass' END AS status
FROM a
