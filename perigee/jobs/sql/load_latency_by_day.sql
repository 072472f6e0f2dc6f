-- Per feed day: first and last load, hours from the day's start to the first load, distinct loads.
SELECT feed_date, min(updated_at) AS first_loaded_at, max(updated_at) AS last_loaded_at,
       (epoch_us(min(updated_at)) - epoch_us(CAST(feed_date AS TIMESTAMP))) / 3600000000.0 AS hours_to_first_load,
       count(DISTINCT _version) AS loads
FROM approach_versions GROUP BY feed_date
