-- Per landed feed day of 2026: rows read, rows written, current rows on the day, pass or fail.
WITH counts AS (
    SELECT feed_date, count(*) AS rows_read,
           count(DISTINCT CASE WHEN neo_id IS NOT NULL AND regexp_full_match(close_approach_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(close_approach_date, '%Y-%m-%d') IS NOT NULL THEN (neo_id, close_approach_date) END) AS rows_written
    FROM raw_approaches WHERE feed_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31' GROUP BY feed_date),
cur AS (
    SELECT close_approach_date AS feed_date, count(DISTINCT neo_id) AS n FROM approach_versions
    GROUP BY close_approach_date)
SELECT feed_date, rows_read, rows_written, coalesce(n, 0) AS current_on_day, coalesce(n, 0) >= 1 AS passed
FROM counts LEFT JOIN cur USING (feed_date)
