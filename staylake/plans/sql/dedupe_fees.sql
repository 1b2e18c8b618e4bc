-- One fee item per current order and exact name, by priority then position.
WITH cur AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
), f AS (
    SELECT uid, json_transform(fees, '{"otherFees":[{"name":"VARCHAR","grossAmount":"DECIMAL(24,9)","isEditable":"BOOLEAN"}]}') AS j
    FROM cur
), items AS (
    SELECT uid AS order_uid, unnest(j.otherFees) AS it, CAST(generate_subscripts(j.otherFees, 1) - 1 AS INTEGER) AS position FROM f
), r AS (
    SELECT order_uid, position, it.name AS name, it.grossAmount AS amount,
           CASE WHEN it.isEditable = false AND it.grossAmount > 0 THEN 1
                WHEN it.isEditable = true AND it.grossAmount > 0 THEN 2
                WHEN it.isEditable = false THEN 3 ELSE 4 END AS pr
    FROM items
)
SELECT order_uid, position, name, amount FROM r
QUALIFY row_number() OVER (PARTITION BY order_uid, name ORDER BY pr, position) = 1
