-- Current transactions with UTC creation times.
SELECT uid AS transaction_id, order_uid AS order_id, type, status, CAST(amount AS DECIMAL(24,9)) AS amount,
       manual AS is_manual,
       CASE WHEN regexp_matches(created_zoned_date_time,
                '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$')
            THEN TRY_CAST(created_zoned_date_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS created_at
FROM raw_transactions
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
