-- Per month and maximum-diameter class: current hazardous approaches and the closest miss.
WITH current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY neo_id, close_approach_date
            ORDER BY _version DESC, feed_date DESC, name DESC NULLS LAST,
                     diameter_min_km DESC NULLS LAST, diameter_max_km DESC NULLS LAST,
                     is_potentially_hazardous DESC NULLS LAST, relative_velocity_kmh DESC NULLS LAST,
                     miss_distance_km DESC NULLS LAST, orbiting_body DESC NULLS LAST,
                     updated_at DESC, approach_month DESC) AS rn
        FROM approach_versions)
    WHERE rn = 1)
SELECT approach_month,
       CASE WHEN coalesce(diameter_max_km, 0) = 0 THEN 'unknown' WHEN diameter_max_km < 0.14 THEN 'under_140m' WHEN diameter_max_km < 1.0 THEN '140m_to_1km'
            ELSE 'over_1km' END AS size_class,
       count(*) AS approaches, min(miss_distance_km) AS closest_miss_km
FROM current_rows WHERE is_potentially_hazardous = 1
GROUP BY 1, 2
