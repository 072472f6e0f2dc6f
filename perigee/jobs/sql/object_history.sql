-- The successive states of each object, with the versions from and to which they held.
WITH states AS (
    SELECT neo_id, _version, name, diameter_min_km, diameter_max_km, is_potentially_hazardous,
           {'a': name, 'b': diameter_min_km, 'c': diameter_max_km, 'd': is_potentially_hazardous} AS state
    FROM approach_versions
    QUALIFY row_number() OVER (
        PARTITION BY neo_id, _version
        ORDER BY close_approach_date DESC, name DESC NULLS LAST, diameter_min_km DESC NULLS LAST,
                 diameter_max_km DESC NULLS LAST, is_potentially_hazardous DESC NULLS LAST) = 1),
changes AS (
    SELECT * FROM states
    WINDOW by_version AS (PARTITION BY neo_id ORDER BY _version)
    QUALIFY row_number() OVER by_version = 1 OR lag(state) OVER by_version IS DISTINCT FROM state)
SELECT neo_id, _version AS from_version, lead(_version) OVER (PARTITION BY neo_id ORDER BY _version) AS to_version,
       name, diameter_min_km, diameter_max_km, is_potentially_hazardous
FROM changes
