-- Per date of 2026, the current approach with the smallest miss distance; ties to the smaller id.
WITH current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY neo_id, close_approach_date
            ORDER BY _version DESC, feed_date DESC, name DESC NULLS LAST,
                     diameter_min_km DESC NULLS LAST, diameter_max_km DESC NULLS LAST,
                     is_potentially_hazardous DESC NULLS LAST, relative_velocity_kmh DESC NULLS LAST,
                     miss_distance_km DESC NULLS LAST, orbiting_body DESC NULLS LAST,
                     updated_at DESC, approach_month DESC) AS rn
        FROM approach_versions)
    WHERE rn = 1)
SELECT close_approach_date, neo_id, name, miss_distance_km, is_potentially_hazardous FROM (
    SELECT *, row_number() OVER (PARTITION BY close_approach_date ORDER BY miss_distance_km, neo_id) AS r
    FROM current_rows WHERE close_approach_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31')
WHERE r = 1
