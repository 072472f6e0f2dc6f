-- Keys with a superseded row whose hazard flag differs from the current row's flag.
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
SELECT c.neo_id, c.close_approach_date,
       CASE WHEN c.is_potentially_hazardous = 0 THEN 'withdrawn' ELSE 'raised' END AS change,
       c._version AS current_version
FROM current_rows c
WHERE EXISTS (SELECT 1 FROM approach_versions v
              WHERE v.neo_id = c.neo_id AND v.close_approach_date = c.close_approach_date
                AND v.is_potentially_hazardous <> c.is_potentially_hazardous)
