-- The seven successive days of each year with the most current approaches.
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
per_day AS (
    SELECT close_approach_date AS day, count(*) AS n, count(*) FILTER (is_potentially_hazardous = 1) AS hazardous
    FROM current_rows GROUP BY day),
years AS (SELECT DISTINCT year(day) AS y FROM per_day),
starts AS (
    SELECT y, CAST(unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 25), INTERVAL 1 DAY)) AS DATE) AS start
    FROM years),
stretches AS (
    SELECT y, start, sum(n) AS n, sum(hazardous) AS hazardous
    FROM starts JOIN per_day ON day BETWEEN start AND start + 6 GROUP BY y, start)
SELECT CAST(y AS INTEGER) AS year, start AS starts_on, CAST(n AS BIGINT) AS approaches, CAST(hazardous AS BIGINT) AS hazardous
FROM stretches QUALIFY row_number() OVER (PARTITION BY y ORDER BY n DESC, start) = 1
