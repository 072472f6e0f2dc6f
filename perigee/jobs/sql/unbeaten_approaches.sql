-- Current approaches with a known distance that no other beats in distance, size and speed.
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
    WHERE rn = 1),
known AS (SELECT * FROM current_rows WHERE miss_distance_km <> 0)
SELECT neo_id, close_approach_date, name, diameter_max_km, relative_velocity_kmh, miss_distance_km
FROM known AS a WHERE NOT EXISTS (
    SELECT 1 FROM known AS b
    WHERE b.miss_distance_km <= a.miss_distance_km AND b.diameter_max_km >= a.diameter_max_km
      AND b.relative_velocity_kmh >= a.relative_velocity_kmh
      AND (b.miss_distance_km < a.miss_distance_km OR b.diameter_max_km > a.diameter_max_km
           OR b.relative_velocity_kmh > a.relative_velocity_kmh))
