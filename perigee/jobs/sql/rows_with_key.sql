-- Raw rows with both parts of the key.
SELECT * FROM raw_approaches WHERE neo_id IS NOT NULL AND close_approach_date IS NOT NULL
