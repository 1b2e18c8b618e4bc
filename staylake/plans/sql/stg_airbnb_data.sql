-- Airbnb-listed current properties with mean rating and review count.
WITH p AS (
    SELECT * FROM raw_properties QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
), r AS (
    SELECT * FROM raw_property_reviews_airbnb QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
), agg AS (
    SELECT property_uid, round(AVG(CAST(rating AS DECIMAL(38,10))), 2) AS avg_rating, COUNT(*) AS n
    FROM r GROUP BY property_uid
)
SELECT p.uid AS property_id, json_extract_string(airbnb_data, '$.airbnbId') AS airbnb_id,
       CAST(json_extract(airbnb_data, '$.active') AS BOOLEAN) AS is_active_for_airbnb,
       CAST(agg.avg_rating AS DOUBLE) AS average_review_score, COALESCE(agg.n, 0) AS total_reviews
FROM p LEFT JOIN agg ON agg.property_uid = p.uid
WHERE json_extract_string(airbnb_data, '$.airbnbId') IS NOT NULL
  AND trim(json_extract_string(airbnb_data, '$.airbnbId')) <> ''
