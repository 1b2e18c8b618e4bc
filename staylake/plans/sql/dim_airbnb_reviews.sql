-- Review dimension over the current reviews.
WITH cur AS (
    SELECT * FROM raw_property_reviews_airbnb QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _load_id DESC) = 1
), d AS (
    SELECT *, CAST(CASE WHEN regexp_matches(creation_date, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$')
                        THEN TRY_CAST(creation_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS DATE) AS rd
    FROM cur
)
SELECT uid AS review_id, property_uid AS property_id, rating AS overall_rating,
       CAST(year(rd) AS INTEGER) AS review_year, CAST(month(rd) AS INTEGER) AS review_month,
       strftime(rd, '%B %Y') AS review_month_year, CAST(length(public_review) AS INTEGER) AS content_length,
       COALESCE(rating >= 5, false) AS is_perfect, COALESCE(rating <= 3, false) AS is_negative
FROM d
