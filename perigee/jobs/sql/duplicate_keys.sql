-- Keys repeated within one feed day, with copies and distinct variants.
SELECT feed_date, neo_id, close_approach_date, count(*) AS copies,
       count(DISTINCT (name, diameter_min_km, diameter_max_km, is_potentially_hazardous,
                       relative_velocity_kmh, miss_distance_km, orbiting_body)) AS variants
FROM raw_approaches WHERE neo_id IS NOT NULL AND close_approach_date IS NOT NULL
GROUP BY feed_date, neo_id, close_approach_date HAVING count(*) >= 2
