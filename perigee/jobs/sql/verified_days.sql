-- Per day of 2024-01-01 to 2027-01-31: distinct ids on that approach date against a minimum of 1.
WITH counts AS (
    SELECT close_approach_date AS day, count(DISTINCT neo_id) AS row_count FROM approach_versions
    GROUP BY close_approach_date)
SELECT CAST(d AS DATE) AS day, coalesce(row_count, 0) AS row_count, 1 AS min_rows, coalesce(row_count, 0) >= 1 AS passed
FROM range(DATE '2024-01-01', DATE '2027-02-01', INTERVAL 1 DAY) t(d)
LEFT JOIN counts ON counts.day = CAST(d AS DATE)
