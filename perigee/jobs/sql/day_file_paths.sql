-- The one-file-per-day path of every landed feed day.
SELECT DISTINCT feed_date,
       's3a://raw-data/asteroids/' || strftime(feed_date, '%Y/%m/%d') || '/' || strftime(feed_date, '%Y-%m-%d') || '.parquet' AS path
FROM raw_approaches
