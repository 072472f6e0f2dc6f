-- The current view after loading every raw feed day on its own, stamped the next day at 05:00 UTC.
WITH day_batches AS (
    SELECT neo_id, name, diameter_min_km, diameter_max_km, CAST(is_potentially_hazardous AS SMALLINT) AS is_potentially_hazardous,
           CAST(close_approach_date AS DATE) AS close_approach_date, relative_velocity_kmh, miss_distance_km, orbiting_body,
           CAST(feed_date AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 5 HOUR AS stamp, feed_date,
           CAST(year(CAST(close_approach_date AS DATE)) * 100 + month(CAST(close_approach_date AS DATE)) AS INTEGER) AS approach_month
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY feed_date, neo_id, close_approach_date
            ORDER BY name DESC NULLS LAST, diameter_min_km DESC NULLS LAST,
                     diameter_max_km DESC NULLS LAST, is_potentially_hazardous DESC NULLS LAST,
                     relative_velocity_kmh DESC NULLS LAST, miss_distance_km DESC NULLS LAST,
                     orbiting_body DESC NULLS LAST) AS rn
        FROM raw_approaches WHERE neo_id IS NOT NULL AND regexp_full_match(close_approach_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(close_approach_date, '%Y-%m-%d') IS NOT NULL)
    WHERE rn = 1),
merged AS (
    SELECT * FROM approach_versions
    UNION ALL
    SELECT neo_id, name, diameter_min_km, diameter_max_km, is_potentially_hazardous, close_approach_date,
           relative_velocity_kmh, miss_distance_km, orbiting_body, timezone('UTC', stamp) AS updated_at,
           CAST(epoch(stamp) AS BIGINT) AS _version, feed_date, approach_month
    FROM day_batches)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY neo_id, close_approach_date ORDER BY _version DESC, feed_date DESC, name DESC NULLS LAST,
                     diameter_min_km DESC NULLS LAST, diameter_max_km DESC NULLS LAST,
                     is_potentially_hazardous DESC NULLS LAST, relative_velocity_kmh DESC NULLS LAST,
                     miss_distance_km DESC NULLS LAST, orbiting_body DESC NULLS LAST,
                     updated_at DESC, approach_month DESC) AS rn FROM merged)
WHERE rn = 1
