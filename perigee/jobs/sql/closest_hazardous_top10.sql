-- The ten nearest current hazardous approaches of 2025-05-19 to 2026-12-31.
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
SELECT CAST(row_number() OVER (ORDER BY miss_distance_km, neo_id, close_approach_date) AS INTEGER) AS rank,
       neo_id, close_approach_date, name, diameter_max_km, miss_distance_km, relative_velocity_kmh
FROM current_rows
WHERE is_potentially_hazardous = 1 AND close_approach_date BETWEEN DATE '2025-05-19' AND DATE '2026-12-31'
ORDER BY miss_distance_km, neo_id, close_approach_date
LIMIT 10
