-- Valid raw keys that the versioned table does not hold at all.
WITH raw_keys AS (
    SELECT neo_id, CAST(close_approach_date AS DATE) AS close_approach_date,
           max(feed_date) AS last_feed_date, count(*) AS raw_rows
    FROM raw_approaches WHERE neo_id IS NOT NULL AND regexp_full_match(close_approach_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(close_approach_date, '%Y-%m-%d') IS NOT NULL
    GROUP BY neo_id, CAST(close_approach_date AS DATE))
SELECT * FROM raw_keys r
WHERE NOT EXISTS (SELECT 1 FROM approach_versions v
                  WHERE v.neo_id = r.neo_id AND v.close_approach_date = r.close_approach_date)
