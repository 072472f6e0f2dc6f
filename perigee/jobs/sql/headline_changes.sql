-- When approaches entered and left the ten closest hazardous ones of a period, comparing the lists of successive load dates.
WITH loads AS (
    SELECT *, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS loaded FROM approach_versions),
dates AS (
    SELECT CAST(unnest(generate_series(min(loaded), max(loaded), INTERVAL 1 DAY)) AS DATE) AS day FROM loads),
views AS (
    SELECT day, l.* FROM dates JOIN loads AS l
      ON l.loaded <= day AND l.close_approach_date BETWEEN DATE '2025-05-19' AND DATE '2026-12-31'
    QUALIFY row_number() OVER (
        PARTITION BY day, neo_id, close_approach_date
        ORDER BY _version DESC, feed_date DESC, name DESC NULLS LAST, diameter_min_km DESC NULLS LAST,
                 diameter_max_km DESC NULLS LAST, is_potentially_hazardous DESC NULLS LAST, relative_velocity_kmh DESC NULLS LAST,
                 miss_distance_km DESC NULLS LAST, orbiting_body DESC NULLS LAST) = 1),
listed AS (
    SELECT day, neo_id, close_approach_date,
           row_number() OVER (PARTITION BY day ORDER BY miss_distance_km, neo_id, close_approach_date) AS rank
    FROM views WHERE is_potentially_hazardous = 1 QUALIFY rank <= 10)
SELECT day AS changed_on, neo_id, close_approach_date, 'entered' AS change, CAST(rank AS INTEGER) AS rank
FROM listed AS a
WHERE NOT EXISTS (SELECT 1 FROM listed AS b WHERE b.day = a.day - 1 AND b.neo_id = a.neo_id AND b.close_approach_date = a.close_approach_date)
UNION ALL
SELECT day + 1, neo_id, close_approach_date, 'left', CAST(rank AS INTEGER)
FROM listed AS a
WHERE day < (SELECT max(day) FROM dates)
  AND NOT EXISTS (SELECT 1 FROM listed AS b WHERE b.day = a.day + 1 AND b.neo_id = a.neo_id AND b.close_approach_date = a.close_approach_date)
