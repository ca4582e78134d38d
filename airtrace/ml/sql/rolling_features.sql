SELECT icao24, time_bucket(INTERVAL 5 MINUTE, time_position) - to_minutes(back) AS feature_ts,
       avg(velocity) AS avg_velocity, max(velocity) AS max_velocity,
       avg(baro_altitude) AS avg_altitude, max(baro_altitude) AS max_altitude,
       avg(vertical_rate) AS avg_vertical_rate, count(*) AS position_count
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM stored_states)
GROUP BY ALL
