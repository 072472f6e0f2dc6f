-- Keys reported by two or more feed days.
SELECT neo_id, close_approach_date, count(DISTINCT feed_date) AS feed_days,
       min(feed_date) AS first_feed_date, max(feed_date) AS last_feed_date
FROM raw_approaches WHERE neo_id IS NOT NULL AND close_approach_date IS NOT NULL
GROUP BY neo_id, close_approach_date HAVING count(DISTINCT feed_date) >= 2
