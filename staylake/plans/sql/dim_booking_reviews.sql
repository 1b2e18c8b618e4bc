-- Review scores as percentages of the content maximum, with flags.
WITH r AS (
    SELECT parent_key AS property_id,
           json_transform(body, '{"reviewScores":{"reviewScore":{"score":"DECIMAL(24,9)"},"contentScore":{"score":"DECIMAL(24,9)","maxScore":"DECIMAL(24,9)"},"qualityRatingScore":{"score":"DECIMAL(24,9)"}}}').reviewScores AS s
    FROM api_responses WHERE endpoint = 'reviews_booking' AND status = 200 AND body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_key ORDER BY response_id DESC) = 1
)
SELECT property_id,
       CASE WHEN s.contentScore.maxScore <> 0 THEN CAST(round(s.reviewScore.score * 100 / s.contentScore.maxScore, 1) AS DECIMAL(24,9)) END AS overall_pct,
       CASE WHEN s.contentScore.maxScore <> 0 THEN CAST(round(s.contentScore.score * 100 / s.contentScore.maxScore, 1) AS DECIMAL(24,9)) END AS content_pct,
       CASE WHEN s.contentScore.maxScore <> 0 THEN CAST(round(s.qualityRatingScore.score * 100 / s.contentScore.maxScore, 1) AS DECIMAL(24,9)) END AS quality_pct,
       COALESCE(s.contentScore.maxScore <> 0 AND s.reviewScore.score / s.contentScore.maxScore >= 0.9, false) AS is_excellent,
       COALESCE(s.contentScore.maxScore <> 0 AND s.reviewScore.score / s.contentScore.maxScore <= 0.5, false) AS is_poor
FROM r WHERE s IS NOT NULL
