-- The 20 properties with the highest mean rating over current reviews.
WITH cur AS (
    SELECT * FROM raw_property_reviews_airbnb QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
)
SELECT property_uid AS property_id, AVG(rating) AS avg_rating, COUNT(*) AS reviews
FROM cur WHERE rating IS NOT NULL GROUP BY property_uid
ORDER BY avg_rating DESC, reviews DESC, property_id LIMIT 20
