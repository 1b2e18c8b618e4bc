-- Orders of booked leads whose total differs from the net payments on them.
WITH leads AS (
    SELECT * FROM raw_leads QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
), orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
), payments AS (
    SELECT * FROM raw_transactions QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
), paid AS (
    SELECT order_uid, SUM(CASE type WHEN 'SALE' THEN amount WHEN 'REFUND' THEN -amount END) AS net
    FROM payments WHERE status = 'SUCCESS' GROUP BY order_uid
)
SELECT o.uid AS order_id, o.lead_uid AS lead_id, o.currency,
       CASE WHEN regexp_matches(l.check_in_local_date_time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$')
            THEN CAST(TRY_CAST(l.check_in_local_date_time AS TIMESTAMP) AS DATE) END AS check_in_date,
       o.total_amount, CAST(COALESCE(net, 0) AS DECIMAL(24,9)) AS net_paid,
       CAST(o.total_amount - COALESCE(net, 0) AS DECIMAL(24,9)) AS balance
FROM orders o JOIN leads l ON l.uid = o.lead_uid LEFT JOIN paid p ON p.order_uid = o.uid
WHERE l.status = 'BOOKED' AND o.total_amount <> COALESCE(net, 0)
