-- Each current approach with the previous one of the same object and orbiting body.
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
SELECT neo_id, close_approach_date, orbiting_body, miss_distance_km,
       lag(close_approach_date) OVER history AS previous_date,
       CAST(close_approach_date - lag(close_approach_date) OVER history AS INTEGER) AS days_since,
       miss_distance_km - lag(miss_distance_km) OVER history AS miss_change_km
FROM current_rows
WINDOW history AS (PARTITION BY neo_id, orbiting_body ORDER BY close_approach_date)
