WITH gold AS ${current_flights}
SELECT 'bronze.raw_states' AS table_name, 'required_columns' AS check_name, count(*) AS violations
FROM raw_states WHERE ingest_ts IS NULL OR source_time IS NULL OR batch_id IS NULL
UNION ALL
SELECT 'bronze.raw_states', 'known_countries', count(*) FROM ${country_check}
UNION ALL
SELECT 'silver.clean_states', 'unique_key', count(*)
FROM (SELECT 1 FROM stored_states GROUP BY icao24, time_position HAVING count(*) > 1)
UNION ALL
SELECT 'silver.clean_states', 'required_columns', count(*)
FROM stored_states WHERE icao24 IS NULL OR time_position IS NULL OR ingest_ts IS NULL
UNION ALL
SELECT 'silver.clean_states', 'ranges', count(*)
FROM stored_states
WHERE (abs(longitude) <= 180 AND abs(latitude) <= 90) IS NOT TRUE
    OR baro_altitude < -1000 OR velocity < 0
UNION ALL
SELECT 'gold.current_flights', 'unique_key', count(*) - count(DISTINCT icao24) FROM gold
UNION ALL
SELECT 'gold.current_flights', 'required_columns', count(*)
FROM gold WHERE icao24 IS NULL OR time_position IS NULL OR ingest_ts IS NULL
UNION ALL
SELECT 'gold.current_flights', 'freshness',
    (max(time_position_ts) > (SELECT max(time_position) FROM gold) + INTERVAL 15 MINUTE)::BIGINT
FROM ${usable_states}
