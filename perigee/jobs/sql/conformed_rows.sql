-- Raw rows with an id and a valid date, stamped 2027-01-10 05:00:00 UTC and typed for the warehouse.
SELECT neo_id, name, diameter_min_km, diameter_max_km, CAST(is_potentially_hazardous AS SMALLINT) AS is_potentially_hazardous,
       CAST(close_approach_date AS DATE) AS close_approach_date, relative_velocity_kmh, miss_distance_km, orbiting_body,
       TIMESTAMPTZ '2027-01-10 05:00:00+00' AS updated_at, CAST(1799557200 AS BIGINT) AS _version, feed_date,
       CAST(year(CAST(close_approach_date AS DATE)) * 100 + month(CAST(close_approach_date AS DATE)) AS INTEGER) AS approach_month
FROM raw_approaches WHERE neo_id IS NOT NULL AND regexp_full_match(close_approach_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(close_approach_date, '%Y-%m-%d') IS NOT NULL
