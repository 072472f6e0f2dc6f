-- Raw rows of feed days 2025-01-01 to 2025-03-31.
SELECT * FROM raw_approaches WHERE feed_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
