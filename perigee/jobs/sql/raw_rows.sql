-- Every raw row, unchanged.
SELECT * FROM raw_approaches
