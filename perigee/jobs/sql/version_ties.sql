-- Keys whose highest _version is carried by two or more distinct rows.
WITH top AS (
    SELECT neo_id, close_approach_date, max(_version) AS _version FROM approach_versions
    GROUP BY neo_id, close_approach_date),
distinct_top AS (
    SELECT DISTINCT v.* FROM approach_versions v JOIN top USING (neo_id, close_approach_date, _version))
SELECT neo_id, close_approach_date, _version, count(*) AS variants FROM distinct_top
GROUP BY neo_id, close_approach_date, _version HAVING count(*) >= 2
