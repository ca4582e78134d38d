SELECT time_bucket(INTERVAL 1 HOUR, ingest_ts) AS ingest_hour, column_name,
       count(*) AS row_count, count(*) - count(value) AS null_count,
       min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, stddev_pop(value) AS stddev_value
FROM raw_states UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    longitude, latitude, baro_altitude, velocity, true_track, vertical_rate, geo_altitude))
GROUP BY ALL
