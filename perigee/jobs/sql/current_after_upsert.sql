-- The current view of the stored versions plus the batch of a load at 2027-01-10 05:00:00 UTC.
WITH batch AS (
    SELECT neo_id, name, diameter_min_km, diameter_max_km, CAST(is_potentially_hazardous AS SMALLINT) AS is_potentially_hazardous,
           CAST(close_approach_date AS DATE) AS close_approach_date, relative_velocity_kmh, miss_distance_km, orbiting_body,
           TIMESTAMPTZ '2027-01-10 05:00:00+00' AS updated_at, CAST(1799557200 AS BIGINT) AS _version, feed_date,
           CAST(year(CAST(close_approach_date AS DATE)) * 100 + month(CAST(close_approach_date AS DATE)) AS INTEGER) AS approach_month
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY neo_id, close_approach_date
            ORDER BY feed_date DESC, name DESC NULLS LAST, diameter_min_km DESC NULLS LAST,
                     diameter_max_km DESC NULLS LAST, is_potentially_hazardous DESC NULLS LAST,
                     relative_velocity_kmh DESC NULLS LAST, miss_distance_km DESC NULLS LAST,
                     orbiting_body DESC NULLS LAST) AS rn
        FROM raw_approaches
        WHERE neo_id IS NOT NULL AND regexp_full_match(close_approach_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(close_approach_date, '%Y-%m-%d') IS NOT NULL AND feed_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31')
    WHERE rn = 1),
merged AS (SELECT * FROM approach_versions UNION ALL SELECT * FROM batch)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY neo_id, close_approach_date ORDER BY _version DESC, feed_date DESC, name DESC NULLS LAST,
                     diameter_min_km DESC NULLS LAST, diameter_max_km DESC NULLS LAST,
                     is_potentially_hazardous DESC NULLS LAST, relative_velocity_kmh DESC NULLS LAST,
                     miss_distance_km DESC NULLS LAST, orbiting_body DESC NULLS LAST,
                     updated_at DESC, approach_month DESC) AS rn FROM merged)
WHERE rn = 1
