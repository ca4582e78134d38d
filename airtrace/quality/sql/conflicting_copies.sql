WITH repeated AS (
    SELECT time_bucket(INTERVAL 1 HOUR, min(ingest_ts)) AS ingest_hour, column_name,
           count(DISTINCT value) + bool_or(value IS NULL)::INT AS versions
    FROM ${usable_states} UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        longitude, latitude, baro_altitude, velocity, true_track, vertical_rate, geo_altitude))
    GROUP BY icao24, time_position, column_name
    HAVING count(*) > 1)
SELECT ingest_hour, column_name, count(*) AS repeated_keys,
       count(*) FILTER (versions > 1) AS conflicting_keys
FROM repeated
GROUP BY ALL
