-- Calls and quota used per endpoint and in total.
WITH g AS (
    SELECT endpoint, COUNT(*) AS calls,
           arg_min_null(quota_remaining, (fetched_at, response_id)) AS f,
           arg_max_null(quota_remaining, (fetched_at, response_id)) AS l
    FROM api_responses GROUP BY endpoint
    UNION ALL
    SELECT 'ALL', COUNT(*), arg_min_null(quota_remaining, (fetched_at, response_id)),
           arg_max_null(quota_remaining, (fetched_at, response_id))
    FROM api_responses
)
SELECT endpoint, calls, CASE WHEN f IS NULL OR l IS NULL THEN -1 ELSE f - l END AS quota_used FROM g
