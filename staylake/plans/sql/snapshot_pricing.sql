-- Calendar versions per property and date, opened when any value changes between loads.
WITH r AS (SELECT DISTINCT * FROM raw_property_calendar),
w AS (
    SELECT *, lag(struct_pack(pricing__value, pricing__currency, availability__unavailable,
                              availability__unavailability_reason, availability__minimum_stay_length,
                              availability__maximum_stay_length, availability__available_for_check_in,
                              availability__available_for_check_out, adjusted_by_custom_pricing_period))
              OVER (PARTITION BY property_uid, date ORDER BY _load_id) AS prev,
           struct_pack(pricing__value, pricing__currency, availability__unavailable,
                       availability__unavailability_reason, availability__minimum_stay_length,
                       availability__maximum_stay_length, availability__available_for_check_in,
                       availability__available_for_check_out, adjusted_by_custom_pricing_period) AS cur,
           row_number() OVER (PARTITION BY property_uid, date ORDER BY _load_id) AS rn
    FROM r
), o AS (SELECT * FROM w WHERE rn = 1 OR cur IS DISTINCT FROM prev)
SELECT property_uid AS property_id, TRY_CAST(date AS DATE) AS date, pricing__value AS price,
       availability__unavailable AS is_unavailable,
       (to_timestamp(CAST(split_part(_load_id, '.', 1) AS BIGINT)) AT TIME ZONE 'UTC') AS valid_from,
       lead((to_timestamp(CAST(split_part(_load_id, '.', 1) AS BIGINT)) AT TIME ZONE 'UTC')) OVER (PARTITION BY property_uid, date ORDER BY _load_id) AS valid_to
FROM o
