-- Stored rows whose month partition is not their approach date's month.
SELECT * FROM approach_versions
WHERE approach_month <> year(close_approach_date) * 100 + month(close_approach_date)
