-- Per feed day: rows with a NULL id, a NULL date, and either.
SELECT feed_date, count(*) FILTER (WHERE neo_id IS NULL) AS null_id,
       count(*) FILTER (WHERE close_approach_date IS NULL) AS null_date, count(*) AS dropped
FROM raw_approaches WHERE neo_id IS NULL OR close_approach_date IS NULL GROUP BY feed_date
