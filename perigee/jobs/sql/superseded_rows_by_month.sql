-- Per month partition: stored rows, distinct keys, and their difference.
SELECT approach_month, count(*) AS stored_rows, count(DISTINCT (neo_id, close_approach_date)) AS current_rows,
       count(*) - count(DISTINCT (neo_id, close_approach_date)) AS superseded_rows
FROM approach_versions GROUP BY approach_month
