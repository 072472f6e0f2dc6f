-- Current approaches per month and orbiting body.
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
SELECT approach_month, orbiting_body, count(*) AS approaches FROM current_rows GROUP BY approach_month, orbiting_body
