-- The table after compacting months 202401 to 202412: other months unchanged, chosen months current rows only.
SELECT * FROM approach_versions WHERE approach_month NOT BETWEEN 202401 AND 202412
UNION ALL
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY neo_id, close_approach_date ORDER BY _version DESC, feed_date DESC, name DESC NULLS LAST,
                     diameter_min_km DESC NULLS LAST, diameter_max_km DESC NULLS LAST,
                     is_potentially_hazardous DESC NULLS LAST, relative_velocity_kmh DESC NULLS LAST,
                     miss_distance_km DESC NULLS LAST, orbiting_body DESC NULLS LAST,
                     updated_at DESC, approach_month DESC) AS rn
    FROM approach_versions WHERE approach_month BETWEEN 202401 AND 202412)
WHERE rn = 1
