-- Successful payments per order currency.
WITH t AS (
    SELECT * FROM raw_transactions QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
), paid AS (
    SELECT order_uid, COALESCE(SUM(amount) FILTER (WHERE type = 'SALE'), 0) AS total_paid
    FROM t WHERE status = 'SUCCESS' GROUP BY order_uid
), o AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
)
SELECT o.currency, CAST(SUM(total_paid) AS DECIMAL(24,9)) AS total_paid, COUNT(*) AS orders
FROM paid JOIN o ON o.uid = paid.order_uid GROUP BY o.currency
