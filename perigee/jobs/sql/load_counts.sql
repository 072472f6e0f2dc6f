-- Per feed day: rows read and distinct valid keys written.
SELECT feed_date, count(*) AS rows_read,
       count(DISTINCT CASE WHEN neo_id IS NOT NULL AND regexp_full_match(close_approach_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(close_approach_date, '%Y-%m-%d') IS NOT NULL THEN (neo_id, close_approach_date) END) AS rows_written
FROM raw_approaches GROUP BY feed_date
