-- Current rows per approach date over all dates: distinct ids on the date.
SELECT close_approach_date, count(DISTINCT neo_id) AS row_count FROM approach_versions GROUP BY close_approach_date
