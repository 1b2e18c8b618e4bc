-- Current reviews with category ratings pivoted and comments joined.
WITH cur AS (
    SELECT * FROM raw_property_reviews_airbnb QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
), c AS (
    SELECT *, COALESCE(json_transform(rating_categories, '[{"category":"VARCHAR","rate":"BIGINT","comment":"VARCHAR"}]'), []) AS cats
    FROM cur
)
SELECT uid AS review_id, property_uid AS property_id, lead_uid AS lead_id,
       CAST(CASE WHEN regexp_matches(creation_date, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$')
                 THEN TRY_CAST(creation_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS DATE) AS review_date,
       guest_name AS author_name, rating AS overall_rating, public_review AS content,
       CASE WHEN len(list_filter(list_transform(cats, lambda x: x.comment), lambda x: x IS NOT NULL)) > 0
            THEN array_to_string(list_filter(list_transform(cats, lambda x: x.comment), lambda x: x IS NOT NULL), chr(10)) END AS comments,
       list_max(list_transform(list_filter(cats, lambda x: x.category = 'ACCURACY' AND x.rate IS NOT NULL), lambda x: x.rate)) AS rating_accuracy,
       list_max(list_transform(list_filter(cats, lambda x: x.category = 'CLEANLINESS' AND x.rate IS NOT NULL), lambda x: x.rate)) AS rating_cleanliness,
       list_max(list_transform(list_filter(cats, lambda x: x.category = 'CHECKIN' AND x.rate IS NOT NULL), lambda x: x.rate)) AS rating_checkin,
       list_max(list_transform(list_filter(cats, lambda x: x.category = 'VALUE' AND x.rate IS NOT NULL), lambda x: x.rate)) AS rating_value,
       list_max(list_transform(list_filter(cats, lambda x: x.category = 'LOCATION' AND x.rate IS NOT NULL), lambda x: x.rate)) AS rating_location,
       list_max(list_transform(list_filter(cats, lambda x: COALESCE(x.category, 'Communication') = 'Communication' AND x.rate IS NOT NULL), lambda x: x.rate)) AS rating_communication
FROM c
