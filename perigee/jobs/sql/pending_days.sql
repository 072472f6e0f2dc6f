-- Per day of 2023-12-01 to 2027-01-31: loaded, landed or missing.
SELECT CAST(d AS DATE) AS day,
       CASE WHEN CAST(d AS DATE) IN (SELECT feed_date FROM approach_versions) THEN 'loaded'
            WHEN CAST(d AS DATE) IN (SELECT feed_date FROM raw_approaches) THEN 'landed'
            ELSE 'missing' END AS status
FROM range(DATE '2023-12-01', DATE '2027-02-01', INTERVAL 1 DAY) t(d)
