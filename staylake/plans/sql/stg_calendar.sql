-- Current calendar row per property and date, typed.
SELECT property_uid AS property_id,
       CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(date AS DATE) END AS date,
       CAST(pricing__value AS DECIMAL(24,9)) AS price, pricing__currency AS currency,
       availability__unavailable AS is_unavailable,
       availability__unavailability_reason AS unavailability_reason,
       availability__minimum_stay_length AS min_stay, availability__maximum_stay_length AS max_stay,
       availability__available_for_check_in AS can_check_in,
       availability__available_for_check_out AS can_check_out,
       adjusted_by_custom_pricing_period AS custom_pricing
FROM raw_property_calendar
QUALIFY row_number() OVER (PARTITION BY property_uid, date ORDER BY _load_id DESC) = 1
