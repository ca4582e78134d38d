SELECT time_bucket(INTERVAL 1 HOUR, time_position) AS hour_start,
       if(latitude = 90, 89, floor(latitude))::INT AS lat_cell,
       if(longitude = 180, -180, floor(longitude))::INT AS lon_cell,
       count(*) AS report_count, count(DISTINCT icao24) AS aircraft_count,
       avg(baro_altitude) AS avg_altitude
FROM stored_states
WHERE NOT on_ground
GROUP BY ALL
