-- Category of every fee item of the current orders.
WITH cur AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
), f AS (
    SELECT uid, json_transform(fees, '{"otherFees":[{"name":"VARCHAR"}]}') AS j FROM cur
), items AS (
    SELECT uid AS order_uid, unnest(j.otherFees).name AS name, CAST(generate_subscripts(j.otherFees, 1) - 1 AS INTEGER) AS position FROM f
)
SELECT order_uid, position, name,
       CASE WHEN lower(name) LIKE '%clean%' OR name IN ('Housekeeping fee', 'رسوم التنظيف', 'رسوم تنظيف') THEN 'CLEANING'
            WHEN lower(name) LIKE '%airbnb host service%' THEN 'AIRBNB_SERVICE'
            WHEN lower(name) LIKE '%serv%' OR name = 'رسوم الخدمة' THEN 'SERVICE'
            WHEN lower(name) LIKE '%pet%' THEN 'PET'
            WHEN lower(name) LIKE '%management%' THEN 'MANAGEMENT'
            ELSE 'OTHER' END AS category
FROM items
