-- Per feed day: rows dated on another day, and those in another month.
SELECT feed_date, count(*) AS off_day,
       count(*) FILTER (WHERE left(close_approach_date, 7) <> strftime(feed_date, '%Y-%m')) AS off_month
FROM raw_approaches
WHERE close_approach_date IS NOT NULL AND close_approach_date <> strftime(feed_date, '%Y-%m-%d')
GROUP BY feed_date
