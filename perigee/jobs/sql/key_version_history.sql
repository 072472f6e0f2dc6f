-- Per key: stored rows, distinct versions, load-time span and distinct feed days.
SELECT neo_id, close_approach_date, count(*) AS stored_rows, count(DISTINCT _version) AS versions,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
       count(DISTINCT feed_date) AS feed_days
FROM approach_versions GROUP BY neo_id, close_approach_date
