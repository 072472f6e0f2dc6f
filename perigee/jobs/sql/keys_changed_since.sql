-- Keys whose current row was loaded after 2026-07-01 00:00 UTC, with the row current at that moment.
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
then_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY neo_id, close_approach_date
            ORDER BY _version DESC, feed_date DESC, name DESC NULLS LAST,
                     diameter_min_km DESC NULLS LAST, diameter_max_km DESC NULLS LAST,
                     is_potentially_hazardous DESC NULLS LAST, relative_velocity_kmh DESC NULLS LAST,
                     miss_distance_km DESC NULLS LAST, orbiting_body DESC NULLS LAST,
                     updated_at DESC, approach_month DESC) AS rn
        FROM approach_versions WHERE epoch(updated_at) <= epoch(TIMESTAMPTZ '2026-07-01 00:00:00+00'))
    WHERE rn = 1)
SELECT c.neo_id, c.close_approach_date,
       CASE WHEN t.neo_id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       t.is_potentially_hazardous AS prev_flag, c.is_potentially_hazardous AS new_flag,
       t.miss_distance_km AS prev_miss_km, c.miss_distance_km AS new_miss_km
FROM current_rows c LEFT JOIN then_rows t USING (neo_id, close_approach_date)
WHERE epoch(c.updated_at) > epoch(TIMESTAMPTZ '2026-07-01 00:00:00+00')
