-- Every stored version with an approach date in the first quarter of 2025.
SELECT * FROM approach_versions WHERE close_approach_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
