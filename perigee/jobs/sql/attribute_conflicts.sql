-- Objects whose raw rows disagree on name or on the diameter pair.
SELECT neo_id, count(DISTINCT name) AS names, count(DISTINCT (diameter_min_km, diameter_max_km)) AS diameters
FROM raw_approaches WHERE neo_id IS NOT NULL GROUP BY neo_id
HAVING count(DISTINCT name) > 1 OR count(DISTINCT (diameter_min_km, diameter_max_km)) > 1
