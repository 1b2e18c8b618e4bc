-- Cleaning fee plus de-duplicated fee items, summed per category, per current order.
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
                WHEN lower(name) LIKE '%airbnb host service%' THEN 'AIRBNB_SERVICE'
                WHEN lower(name) LIKE '%serv%' OR name = 'رسوم الخدمة' THEN 'SERVICE'
                WHEN lower(name) LIKE '%pet%' THEN 'PET'
                WHEN lower(name) LIKE '%management%' THEN 'MANAGEMENT'
                ELSE 'OTHER' END AS category, amount
    FROM kept
    UNION ALL
    SELECT uid, 'CLEANING', j.cleaningFee.grossAmount FROM f
), sums AS (
    SELECT order_uid,
           SUM(amount) FILTER (WHERE category = 'CLEANING') AS cleaning,
           SUM(amount) FILTER (WHERE category = 'AIRBNB_SERVICE') AS airbnb_service,
           SUM(amount) FILTER (WHERE category = 'SERVICE') AS service,
           SUM(amount) FILTER (WHERE category = 'PET') AS pet,
           SUM(amount) FILTER (WHERE category = 'MANAGEMENT') AS management,
           SUM(amount) FILTER (WHERE category = 'OTHER') AS other,
           SUM(amount) AS total_fees
    FROM all_items GROUP BY order_uid
)
SELECT cur.uid AS order_uid,
       CAST(COALESCE(cleaning, 0) AS DECIMAL(24,9)) AS cleaning,
       CAST(COALESCE(airbnb_service, 0) AS DECIMAL(24,9)) AS airbnb_service,
       CAST(COALESCE(service, 0) AS DECIMAL(24,9)) AS service,
       CAST(COALESCE(pet, 0) AS DECIMAL(24,9)) AS pet,
       CAST(COALESCE(management, 0) AS DECIMAL(24,9)) AS management,
       CAST(COALESCE(other, 0) AS DECIMAL(24,9)) AS other,
       CAST(COALESCE(total_fees, 0) AS DECIMAL(24,9)) AS total_fees
FROM cur LEFT JOIN sums ON sums.order_uid = cur.uid
