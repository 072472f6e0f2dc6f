-- What the loads of each UTC date changed in the current view of each approach month.
WITH dates AS (SELECT DISTINCT neo_id, close_approach_date, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS load_date FROM approach_versions),
views AS (
    SELECT d.load_date, v.*
    FROM dates AS d JOIN approach_versions AS v
      ON v.neo_id = d.neo_id AND v.close_approach_date = d.close_approach_date
     AND CAST(v.updated_at AT TIME ZONE 'UTC' AS DATE) <= d.load_date
    QUALIFY row_number() OVER (
        PARTITION BY v.neo_id, v.close_approach_date, d.load_date
        ORDER BY _version DESC, feed_date DESC, name DESC NULLS LAST, diameter_min_km DESC NULLS LAST,
                 diameter_max_km DESC NULLS LAST, is_potentially_hazardous DESC NULLS LAST, relative_velocity_kmh DESC NULLS LAST,
                 miss_distance_km DESC NULLS LAST, orbiting_body DESC NULLS LAST, updated_at DESC, approach_month DESC) = 1),
steps AS (
    SELECT load_date, year(close_approach_date) * 100 + month(close_approach_date) AS m,
           CAST(COALESCE(is_potentially_hazardous = 1, false) AS INTEGER) AS hazardous,
           row_number() OVER by_date = 1 AS is_new,
           COALESCE(lag(CAST(COALESCE(is_potentially_hazardous = 1, false) AS INTEGER)) OVER by_date, 0) AS was_hazardous,
           {'v': _version, 'f': feed_date, 'n': name, 'a': diameter_min_km, 'b': diameter_max_km, 'h': is_potentially_hazardous,
            's': relative_velocity_kmh, 'd': miss_distance_km, 'o': orbiting_body, 'u': updated_at, 'm': approach_month} AS own,
           lag({'v': _version, 'f': feed_date, 'n': name, 'a': diameter_min_km, 'b': diameter_max_km, 'h': is_potentially_hazardous,
            's': relative_velocity_kmh, 'd': miss_distance_km, 'o': orbiting_body, 'u': updated_at, 'm': approach_month}) OVER by_date AS before
    FROM views WINDOW by_date AS (PARTITION BY neo_id, close_approach_date ORDER BY load_date)),
monthly AS (
    SELECT load_date, m, count(*) FILTER (is_new) AS added, count(*) FILTER (NOT is_new) AS replaced,
           sum(hazardous - was_hazardous) AS hazardous_change
    FROM steps WHERE is_new OR own IS DISTINCT FROM before GROUP BY load_date, m)
SELECT load_date, CAST(m AS INTEGER) AS approach_month, added, replaced, CAST(hazardous_change AS BIGINT) AS hazardous_change,
       CAST(sum(added) OVER so_far AS BIGINT) AS current_rows, CAST(sum(hazardous_change) OVER so_far AS BIGINT) AS hazardous_rows
FROM monthly WINDOW so_far AS (PARTITION BY m ORDER BY load_date)
