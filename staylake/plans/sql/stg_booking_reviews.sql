-- Review scores per property from its latest status-200 response.
WITH r AS (
    SELECT parent_key, response_id,
           json_transform(body, '{"reviewScores":{"replyScore":{"score":"DECIMAL(24,9)"},"contentScore":{"score":"DECIMAL(24,9)","maxScore":"DECIMAL(24,9)"},"reviewScore":{"score":"DECIMAL(24,9)"},"qualityRatingScore":{"score":"DECIMAL(24,9)"},"workFriendlyScore":{"score":"DECIMAL(24,9)"}}}').reviewScores AS s
    FROM api_responses WHERE endpoint = 'reviews_booking' AND status = 200 AND body IS NOT NULL
)
SELECT parent_key AS property_id, s.replyScore.score AS reply_score, s.contentScore.score AS content_score,
       s.reviewScore.score AS review_score, s.qualityRatingScore.score AS quality_rating_score,
       s.workFriendlyScore.score AS work_friendly_score, s.contentScore.maxScore AS max_score
FROM r WHERE s IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parent_key ORDER BY response_id DESC) = 1
