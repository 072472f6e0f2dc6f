-- Every stored version, unchanged.
SELECT * FROM approach_versions
