-- Stored rows whose version is not the whole epoch seconds of their load time.
SELECT neo_id, close_approach_date, updated_at, _version,
       _version - CAST(floor(epoch_us(updated_at) / 1000000) AS BIGINT) AS diff_seconds
FROM approach_versions
WHERE _version <> CAST(floor(epoch_us(updated_at) / 1000000) AS BIGINT) OR epoch_us(updated_at) % 1000000 <> 0
