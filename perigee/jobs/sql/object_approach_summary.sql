-- Per object: current approaches, hazardous ones, closest miss, first and last dates.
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
SELECT neo_id, count(*) AS approaches, count(*) FILTER (WHERE is_potentially_hazardous = 1) AS hazardous_approaches,
       min(miss_distance_km) AS closest_miss_km, min(close_approach_date) AS first_date,
       max(close_approach_date) AS last_date
FROM current_rows GROUP BY neo_id
