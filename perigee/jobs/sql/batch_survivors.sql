-- One raw row per text key: the later feed day, then the greater payload, NULL lowest.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY neo_id, close_approach_date
        ORDER BY feed_date DESC, name DESC NULLS LAST, diameter_min_km DESC NULLS LAST,
                 diameter_max_km DESC NULLS LAST, is_potentially_hazardous DESC NULLS LAST,
                 relative_velocity_kmh DESC NULLS LAST, miss_distance_km DESC NULLS LAST,
                 orbiting_body DESC NULLS LAST) AS rn
    FROM raw_approaches WHERE neo_id IS NOT NULL AND close_approach_date IS NOT NULL)
WHERE rn = 1
