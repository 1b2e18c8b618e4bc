-- Current orders with nights, rent amounts and reconciled fee totals.
WITH cur AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
), f AS (
    SELECT uid, json_transform(fees, '{"cleaningFee":{"grossAmount":"DECIMAL(24,9)"},"otherFees":[{"name":"VARCHAR","grossAmount":"DECIMAL(24,9)","isEditable":"BOOLEAN"}]}') AS j
    FROM cur
), items AS (
    SELECT uid AS order_uid, unnest(j.otherFees) AS it, CAST(generate_subscripts(j.otherFees, 1) - 1 AS INTEGER) AS position FROM f
), kept AS (
    SELECT order_uid, it.name AS name, it.grossAmount AS amount FROM items
    QUALIFY row_number() OVER (
        PARTITION BY order_uid, it.name
        ORDER BY CASE WHEN it.isEditable = false AND it.grossAmount > 0 THEN 1
                      WHEN it.isEditable = true AND it.grossAmount > 0 THEN 2
                      WHEN it.isEditable = false THEN 3 ELSE 4 END, position) = 1
), all_items AS (
    SELECT order_uid,
           CASE WHEN lower(name) LIKE '%clean%' OR name IN ('Housekeeping fee', 'رسوم التنظيف', 'رسوم تنظيف') THEN 'CLEANING'
                ELSE 'OTHER' END AS category, amount
    FROM kept
    UNION ALL
    SELECT uid, 'CLEANING', j.cleaningFee.grossAmount FROM f
), sums AS (
    SELECT order_uid, SUM(amount) FILTER (WHERE category = 'CLEANING') AS cleaning, SUM(amount) AS total_fees
    FROM all_items GROUP BY order_uid
), r AS (
    SELECT uid, json_transform(rent, '{"rentBreakdowns":["JSON"],"grossPrice":"DECIMAL(24,9)","netPrice":"DECIMAL(24,9)"}') AS j
    FROM cur
)
SELECT cur.uid AS order_id, cur.lead_uid AS lead_id, cur.currency,
       CAST(len(r.j.rentBreakdowns) AS INTEGER) AS total_nights,
       r.j.grossPrice AS rent_gross_amount, r.j.netPrice AS rent_net_amount,
       CAST(COALESCE(total_fees, 0) AS DECIMAL(24,9)) AS total_fees,
       CAST(COALESCE(cleaning, 0) AS DECIMAL(24,9)) AS total_cleaning_fee,
       cur.total_amount, cur.total_taxes_amount,
       CASE WHEN regexp_matches(cur.updated_utc_date_time,
                '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$')
            THEN TRY_CAST(cur.updated_utc_date_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS updated_at
FROM cur JOIN r USING (uid) LEFT JOIN sums ON sums.order_uid = cur.uid
