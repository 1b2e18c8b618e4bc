-- Payment fact per order over current successful transactions.
WITH cur AS (
    SELECT * FROM raw_transactions
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
), t AS (
    SELECT order_uid AS order_id, type, amount, manual,
           CASE WHEN regexp_matches(created_zoned_date_time,
                    '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$')
                THEN TRY_CAST(created_zoned_date_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS created_at
    FROM cur WHERE status = 'SUCCESS'
)
SELECT order_id,
       CAST(COALESCE(SUM(amount) FILTER (WHERE type = 'SALE'), 0) AS DECIMAL(24,9)) AS total_paid,
       CAST(COALESCE(SUM(amount) FILTER (WHERE type = 'REFUND'), 0) AS DECIMAL(24,9)) AS total_refunded,
       CAST(COALESCE(SUM(amount) FILTER (WHERE type = 'SALE'), 0)
            - COALESCE(SUM(amount) FILTER (WHERE type = 'REFUND'), 0) AS DECIMAL(24,9)) AS net_paid,
       MIN(created_at) AS first_payment_at,
       MAX(created_at) AS last_payment_at,
       COUNT(*) AS transaction_count,
       COALESCE(bool_or(manual IS TRUE), false) AS has_manual
FROM t GROUP BY order_id
